"""Aggregations for reports and dashboards.

Measures are aggregate ``Column`` expressions usable at any grain.  Grouped
results use Spark's partial aggregation (executors pre-aggregate before the
shuffle); rankings use ``limit`` after ``orderBy`` (a per-partition top-k merge)
or ``row_number`` filters that Spark pre-limits per partition before shuffling.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored


def mean_by(df: DataFrame, keys: Mapping[str, Column], value: str, name: str) -> DataFrame:
    """Mean of ``value`` per group of derived ``keys``, ordered by the keys."""
    grouped = df.groupBy(*[expr.alias(k) for k, expr in keys.items()])
    return grouped.agg(F.avg(F.col(value).cast("double")).alias(name)).orderBy(*keys.keys())


def mean_of_means(per_group: DataFrame, mean_col: str, name: str) -> DataFrame:
    """Unweighted mean of group means: each group weighs the same.  NULL without groups."""
    return per_group.agg(F.avg(mean_col).alias(name))


def measure(df: DataFrame, measures: Mapping[str, Column], by: Sequence[Column | str] = ()) -> DataFrame:
    """Evaluate named aggregate expressions, overall or per group ``by``."""
    named = [expr.alias(name) for name, expr in measures.items()]
    return df.groupBy(*by).agg(*named) if by else df.agg(*named)


def breakdowns(
    df: DataFrame,
    dims: Mapping[str, str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Measures per code of each dimension column, all in one result and one scan.

    ``dims`` maps a dimension name to its fact column.  Grouping sets compute every
    breakdown from the same partial aggregates; ``grouping_id`` tells the rows of
    one dimension from another, so a NULL code stays its own row.
    """
    cols = list(dims.values())
    grouped = df.groupingSets([[c] for c in cols], *cols).agg(
        F.grouping_id(*cols).alias("_gid"), *[expr.alias(n) for n, expr in measures.items()]
    )
    n = len(cols)
    which = None
    code = None
    for i, (name, c) in enumerate(dims.items()):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        which = F.when(cond, F.lit(name)) if which is None else which.when(cond, F.lit(name))
        code = F.when(cond, F.col(c)) if code is None else code.when(cond, F.col(c))
    return grouped.select(which.alias("dimension"), code.alias("code"), *measures.keys())


def share_of_total(df: DataFrame, by: Sequence[str], value: str, name: str, share: str = "share") -> DataFrame:
    """Sum of ``value`` per group and its share of the overall sum (NULL when that is 0).

    The groups are written once, and the overall sum is a scalar subquery over them, so
    ``df`` is read once.
    """
    grouped = stored(df.groupBy(*by).agg(F.sum(F.col(value).cast("double")).alias(name)), "sums")
    total = grouped.agg(F.sum(name)).scalar()
    return grouped.withColumn(share, F.try_divide(F.col(name), F.nullif(total, F.lit(0.0))))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` keeps a top-k per partition and merges them, so only
    ``k`` rows per partition travel; numbering then touches at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank`` 1..k.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so a hot group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
