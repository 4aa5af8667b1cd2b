"""Data-quality rules and profiles.

Rules are named boolean ``Column``s.  Profiles are single-pass aggregates: every
statistic of one profile is computed in one ``agg`` (partial aggregation on the
executors, one tiny final merge), then turned into rows with ``inline`` when the
result is one row per column or rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Rule = tuple[str, Column]


def all_rules(rules: Sequence[Rule]) -> Column:
    """Conjunction of the rules; a NULL in any rule makes the whole test not true."""
    return reduce(lambda a, b: a & b, [expr for _, expr in rules], F.lit(True))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule (a NULL result drops the row)."""
    return df.where(all_rules(rules))


def row_digest(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """A 128-bit fingerprint of a row's values, so whole rows compare by a small key.

    Two 64-bit xxHash values over the columns in opposite orders, each column
    followed by its NULL flag (so a NULL never aliases another column's value);
    -0.0 is folded into 0.0 and NaN equals NaN, as in Spark's grouping.  Rows
    with different values share a fingerprint with probability about
    n^2 / 2^129 for n distinct rows (below 1e-14 at a trillion rows).
    """
    parts = []
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = c + F.lit(0.0).cast(f.dataType)
        parts.append((c, c.isNull()))
    forward = [x for pair in parts for x in pair]
    backward = [x for pair in reversed(parts) for x in pair]
    return F.struct(F.xxhash64(*forward).alias("h1"), F.xxhash64(F.lit(1), *backward).alias("h2"))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """``total_rows``, ``distinct_rows`` over all columns (NULL equal to NULL) and
    ``duplicate_rows``.  Nothing is removed.

    Rows are grouped by their fingerprint: the shuffle carries 16 bytes per
    distinct row and partition instead of every column, and each executor collapses its own
    copies first, so a hot group of copies costs one row per partition.
    """
    per_row = df.groupBy(row_digest(df).alias("_digest")).count()
    return per_row.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Typed ``describe``: one row per column with ``n``, ``mean``, sample ``stddev``,
    ``min`` and ``max`` as doubles (NULLs ignored; ``stddev`` NULL below two values)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.inline(rows))


def time_extent(df: DataFrame, start: str, end: str) -> DataFrame:
    """Row count with the earliest ``start`` and the latest ``end`` (NULLs ignored)."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.min(start).alias("first_pickup"),
        F.max(end).alias("last_dropoff"),
    )


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the number of NULLs of each column, named after the column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])


def cleaning_audit(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows before and after the rules, rows removed and the percentage removed
    (``100 * removed / max(before, 1)``, four places, halves to even)."""
    counted = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("antes"),
        F.count_if(all_rules(rules)).cast("bigint").alias("depois"),
    )
    removed = F.col("antes") - F.col("depois")
    return counted.select(
        "antes",
        "depois",
        removed.alias("removidos"),
        F.bround(removed * 100.0 / F.greatest(F.col("antes"), F.lit(1)), 4).cast("double").alias("perc_removido"),
    )


def time_part_summary(df: DataFrame, ts: str) -> DataFrame:
    """Count, minimum and maximum of the year, month and hour of ``ts``: a range check."""
    parts = {"ano": F.year(ts), "mes": F.month(ts), "hora": F.hour(ts)}
    one = df.agg(
        *[
            agg
            for name, expr in parts.items()
            for agg in (
                F.count(expr).alias(f"{name}_n"),
                F.min(expr).alias(f"{name}_min"),
                F.max(expr).alias(f"{name}_max"),
            )
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("part"),
                F.col(f"{name}_n").cast("bigint").alias("n"),
                F.col(f"{name}_min").cast("int").alias("min_value"),
                F.col(f"{name}_max").cast("int").alias("max_value"),
            )
            for name in parts
        ]
    )
    return one.select(F.inline(rows))


def rule_violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: how many rows fail it (false or NULL).  A row may fail several."""
    one = df.agg(
        *[F.count_if(~F.coalesce(expr, F.lit(False))).cast("bigint").alias(f"r{i}") for i, (_, expr) in enumerate(rules)]
    )
    rows = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("failed")) for i, (name, _) in enumerate(rules)]
    )
    return one.select(F.inline(rows))
