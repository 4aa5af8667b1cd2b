"""Read-only parameterised SQL over a set of named tables (the star).

A query is checked twice before it runs.  As parsed, it may call only functions that work on
their arguments alone.  As analysed by Spark, it may read only the named tables, its own
WITH tables and lists of values, however it came to name them.  The row cap is a ``LIMIT`` inside
the plan, so only the capped rows are ever computed and fetched.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.operators import sqlplan
from strata.session import work_dir

# Named parameter markers as written by Python database drivers: %(name)s
_PY_MARKER = re.compile(r"%\((\w+)\)s")
_SPARK_MARKER = re.compile(r"(?<![:\w]):([A-Za-z_]\w*)")


def spark_markers(sql: str) -> str:
    """Rewrite ``%(name)s`` markers as Spark's ``:name`` and drop trailing semicolons."""
    return re.sub(r"[;\s]+$", "", _PY_MARKER.sub(r":\1", sql))


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    """Expose each table to SQL under its name (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


QUERIES_AT_ONCE = 100


def without_schema(sql: str, schema: str, tables: Collection[str]) -> str:
    """``sql`` with ``schema.table`` written as ``table``; text in literals and comments stays."""
    one_of = "|".join(map(re.escape, tables))
    name = lambda inner: rf'(?:"(?:{inner})"|`(?:{inner})`|\b(?:{inner})\b)'
    skipped = r"'(?:[^']|'')*'|--[^\n]*|/\*[\s\S]*?\*/"
    pattern = rf"(?i)({skipped})|{name(re.escape(schema))}\s*\.\s*(?={name(one_of)})"
    return re.sub(pattern, lambda m: m[1] or "", sql)


def read_only_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, object] | None = None,
    max_rows: int | None = 50,
    tables: Collection[str] = (),
    schema: str | None = None,
) -> DataFrame:
    """Analyse ``sql`` as a subquery with named ``params`` and cap it at ``max_rows``.

    The query may read only ``tables``, also written with the name of their ``schema``.
    Double quotes stand around names, single ones around text.  Raises when it reads anything
    else, calls a function that may reach outside its arguments, computes a name, is not a single
    query or does not resolve.
    """
    text = spark_markers(sql)
    if schema:
        text = without_schema(text, schema, tables)
    used = set(_SPARK_MARKER.findall(text))
    args = {k: v for k, v in (params or {}).items() if k in used}
    parsed = sqlplan.parse(spark, text)
    allowed = {t.lower() for t in tables}
    if outside := sqlplan.source_tables(spark, parsed) - allowed:
        raise PermissionError(f"the query reads {', '.join(sorted(outside))}, not one of its tables")
    sqlplan.check_functions(spark, parsed)
    wrapped = f"SELECT * FROM (\n{text}\n) AS q"
    if max_rows is not None:
        wrapped += f" LIMIT {int(max_rows)}"
    with sqlplan.standard_quotes(spark):
        result = spark.sql(wrapped, args=args) if args else spark.sql(wrapped)
    sqlplan.check_sources(sqlplan.analysed(result), allowed)
    return result


def distinct_names(columns: list[str]) -> list[str]:
    """Column names with a number after the repeats, so that a row object keeps every column."""
    seen: Counter = Counter()
    names = []
    for column in columns:
        seen[column] += 1
        names.append(column if seen[column] == 1 else f"{column}_{seen[column]}")
    return names


RESULT = T.StructType(
    [
        T.StructField("sql", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("rows", T.StringType()),
        T.StructField("truncated", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


def run_queries(
    spark: SparkSession, queries: DataFrame, tables: Collection[str], max_rows: int = 50, concurrent: int = 4, schema: str | None = None
) -> DataFrame:
    """Run each distinct ``(sql, params)`` of ``queries`` over ``tables`` and capture
    ``(sql, params, ok, columns, rows, truncated, error)``; ``rows`` is a JSON array of at
    most ``max_rows`` row objects, and ``truncated`` tells whether there were more.

    Every query is its own Spark job started from the driver (a query plan cannot
    be built inside a task); up to ``concurrent`` of them run at once and share
    the executors.  The driver holds the capped results of a hundred queries at a
    time and writes them out.  Join the result back to the replies on ``(sql, params)``.
    """

    def run(row) -> tuple:
        sql, params_text = row["sql"], row["params"]
        try:
            params = json.loads(params_text) if params_text else {}
            if not isinstance(params, dict):
                raise ValueError("params must be a JSON object")
            df = read_only_query(spark, sql, params, max_rows + 1, tables, schema)
            names = distinct_names(df.columns)
            fetched = [r.asDict(recursive=True) for r in df.toDF(*names).collect()]
            rows = json.dumps(fetched[:max_rows], default=str, ensure_ascii=False)
            return (sql, params_text, True, names, rows, len(fetched) > max_rows, None)
        except Exception as exc:
            return (sql, params_text, False, None, None, None, f"{type(exc).__name__}: {exc}".strip())

    path = f"{work_dir(spark, 'query-results')}/rows"
    distinct = queries.select("sql", "params").distinct().toLocalIterator()
    spark.createDataFrame([], RESULT).write.parquet(path)
    with sqlplan.standard_quotes(spark), ThreadPoolExecutor(max_workers=max(1, concurrent)) as pool:
        while some := list(islice(distinct, QUERIES_AT_ONCE)):
            spark.createDataFrame(list(pool.map(run, some)), RESULT).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


SOURCES = T.StructType(
    [
        T.StructField("sql", T.StringType()),
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("within", T.BooleanType()),
    ]
)


def list_sources(spark: SparkSession, queries: DataFrame, tables: Collection[str], schema: str) -> DataFrame:
    """The tables that each distinct ``sql`` of ``queries`` reads, and whether all are among ``tables``: ``(sql, tables, within)``.

    Names are in lower case and code-point order, with a schema if the text has one; ``tables`` may
    be written with or without ``schema``.  Table functions count by their name.  Text that isn't a
    query has null tables and isn't within.  Spark parses the texts on the driver, a hundred at a time.
    """
    known = {name for t in tables for name in (t.lower(), f"{schema}.{t}".lower())}

    def sources(sql: str) -> tuple:
        try:
            found = sorted(sqlplan.source_tables(spark, sqlplan.parse(spark, spark_markers(sql))))
        except ValueError:
            return sql, None, False
        return sql, found, known.issuperset(found)

    path = f"{work_dir(spark, 'query-sources')}/rows"
    distinct = (row["sql"] for row in queries.select("sql").where("sql is not null").distinct().toLocalIterator())
    spark.createDataFrame([], SOURCES).write.parquet(path)
    while some := list(islice(distinct, QUERIES_AT_ONCE)):
        spark.createDataFrame([sources(sql) for sql in some], SOURCES).write.mode("append").parquet(path)
    return spark.read.schema(SOURCES).parquet(path)
