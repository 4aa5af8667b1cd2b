"""What a SQL text reads and calls, taken from the plans that Spark makes of it.

Generated SQL follows the standard in quoting names ("name"), so texts are parsed with that
setting.  Nothing here runs a query.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

QUOTED_NAMES = "spark.sql.ansi.doubleQuotedIdentifiers"
#: Kinds of built-in functions that work on their arguments alone.  Others may read files or settings, or call methods.
PURE_FUNCTIONS = {
    "agg_funcs", "array_funcs", "bitwise_funcs", "collection_funcs", "conditional_funcs", "conversion_funcs", "csv_funcs", "datetime_funcs",
    "generator_funcs", "hash_funcs", "json_funcs", "lambda_funcs", "map_funcs", "math_funcs", "predicate_funcs", "string_funcs", "struct_funcs",
    "url_funcs", "variant_funcs", "window_funcs",
}
#: Sources without stored rows: no FROM, lists of values and the query's own WITH tables.
OWN_ROWS = {"OneRowRelation", "LocalRelation", "CTERelationRef", "UnionLoopRef"}
_LOGICAL = "org.apache.spark.sql.catalyst.plans.logical"


@contextmanager
def standard_quotes(spark: SparkSession) -> Iterator[None]:
    """Read double quotes as quotes around names within the block."""
    before = spark.conf.get(QUOTED_NAMES)
    if before == "true":
        yield
        return
    spark.conf.set(QUOTED_NAMES, "true")
    try:
        yield
    finally:
        spark.conf.set(QUOTED_NAMES, before)


def parse(spark: SparkSession, text: str):
    """The parsed plan of a SQL text, with one child per statement if it has several; raises ``ValueError`` if it isn't SQL."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    with standard_quotes(spark):
        try:
            return parser.parsePlan(text)
        except (PySparkException, Py4JJavaError) as one:
            try:
                return parser.parsePlan(f"BEGIN\n{text}\n;\nEND")
            except (PySparkException, Py4JJavaError):
                raise ValueError(f"not a query: {one}") from None


def _items(seq) -> Iterator:
    return (seq.apply(i) for i in range(seq.size()))


def _is(spark: SparkSession, node, *kinds: str) -> bool:
    jvm_class = spark._jvm.java.lang.Class
    return any(jvm_class.forName(f"{_LOGICAL}.{kind}").isInstance(node) for kind in kinds)


def source_tables(spark: SparkSession, plan, defined: Collection[str] = ()) -> set[str]:
    """Names of all tables and table functions that a parsed plan reads, in lower case and as written, with dots.

    Names that a WITH defines are no tables from there on, in its main query and in later
    definitions (in its own too if it is recursive).  Raises ``ValueError`` at anything but a query, and at a name that is only
    known once the query runs.
    """
    kind = plan.getClass().getSimpleName()
    if kind == "CompoundBody":
        statements = [s for s in _items(plan.collection()) if s.getClass().getSimpleName() == "SingleStatement"]
        if len(statements) < plan.collection().size():
            raise ValueError("not a list of queries")
        return set().union(*(source_tables(spark, s.parsedPlan(), defined) for s in statements))
    if _is(spark, plan, "Command", "ParsedStatement") or kind == "PlanWithUnresolvedIdentifier":
        raise ValueError(f"not a plain query: {kind}")
    found: set[str] = set()
    if kind == "UnresolvedRelation":
        name = plan.multipartIdentifier().mkString(".").lower()
        found |= set() if name in defined else {name}
    if kind == "UnresolvedTableValuedFunction":
        found.add(plan.name().mkString(".").lower())
    if kind == "UnresolvedWith":
        for named in _items(plan.cteRelations()):
            itself = {named._1().lower()}
            found |= source_tables(spark, named._2(), {*defined, *itself} if plan.allowRecursion() else defined)
            defined = {*defined, *itself}
    for part in (*_items(plan.children()), *_items(plan.subqueries())):
        found |= source_tables(spark, part, defined)
    return found


def check_functions(spark: SparkSession, node) -> None:
    """Raise ``PermissionError`` if a parsed plan or expression calls a function that isn't known to be pure, or by a computed name."""
    kind = node.getClass().getSimpleName()
    if "WithUnresolvedIdentifier" in kind:
        raise PermissionError("the query computes a name")
    if kind == "UnresolvedFunction":
        name = node.nameParts().mkString(".")
        found = spark._jsparkSession.sessionState().functionRegistry().lookupFunction(
            spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier(name)
        )
        if not found.isDefined() or found.get().getGroup() not in PURE_FUNCTIONS:
            raise PermissionError(f"the query calls {name}, which isn't allowed")
    parts = [*_items(node.children())]
    if _is(spark, node, "LogicalPlan"):
        parts += [*_items(node.expressions()), *_items(node.subqueries())]
    if kind == "UnresolvedWith":
        parts += [named._2() for named in _items(node.cteRelations())]
    for part in parts:
        check_functions(spark, part)


def check_sources(plan, allowed: Collection[str]) -> None:
    """Raise ``PermissionError`` if an analysed plan reads anything but the views in ``allowed`` and rows of its own."""
    kind = plan.getClass().getSimpleName()
    if kind == "View" and plan.isTempView() and plan.desc().identifier().table().lower() in allowed:
        return
    parts = [*_items(plan.children()), *_items(plan.subqueries())]
    if kind == "View" or not plan.children().size() and kind not in OWN_ROWS:
        raise PermissionError(f"the query reads something else than its tables: {kind}")
    for part in parts:
        check_sources(part, allowed)


def analysed(df: DataFrame):
    return df._jdf.queryExecution().analyzed()
