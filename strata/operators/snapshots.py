"""Comparisons across landing snapshots.

Each landing day repeats whole months, so what a new day changed is a multiset
difference of rows.  Rows are compared by a fingerprint of every column (NULL equal
to NULL, NaN equal to NaN): each executor collapses its own copies first, so
large groups of identical rows never meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.quality import row_digest


def snapshot_changes(df: DataFrame, day_col: str, old_day, new_day, by: str) -> DataFrame:
    """Rows added and removed between two landing days, per ``by`` value.

    Rows are compared by their fingerprint over every column but the day, so only
    the group key, 16 bytes and two counts per distinct row and partition are shuffled.

    Output ``(by, rows_old, rows_new, added, removed)``; ``rows_new - rows_old ==
    added - removed`` holds for every group.  ``old_day`` may be None (no older
    day), in which case every row is added.
    """
    cols = [c for c in df.columns if c != day_col]
    days = [d for d in (old_day, new_day) if d is not None]
    picked = df.where(F.col(day_col).isin(days))
    tagged = picked.select(
        F.col(by), row_digest(picked, cols).alias("_digest"), (F.col(day_col) == F.lit(new_day)).alias("_is_new")
    )
    per_row = tagged.groupBy(by, "_digest").agg(
        F.count_if(~F.col("_is_new")).alias("_n_old"), F.count_if(F.col("_is_new")).alias("_n_new")
    )
    diff = F.col("_n_new") - F.col("_n_old")
    return per_row.groupBy(by).agg(
        F.sum("_n_old").cast("bigint").alias("rows_old"),
        F.sum("_n_new").cast("bigint").alias("rows_new"),
        F.sum(F.greatest(diff, F.lit(0))).cast("bigint").alias("added"),
        F.sum(F.greatest(-diff, F.lit(0))).cast("bigint").alias("removed"),
    )


def off_period_rows(df: DataFrame, file_col: str, ts: str) -> DataFrame:
    """Per monthly file: rows, rows whose ``ts`` lies outside the file's ``YYYY-MM``
    (or is NULL), and the first and last ``ts``."""
    file_month = F.regexp_extract(F.col(file_col), r"(\d{4}-\d{2})", 1)
    outside = F.col(ts).isNull() | (F.date_format(ts, "yyyy-MM") != file_month)
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(outside).cast("bigint").alias("off_period"),
        F.min(ts).alias("first_pickup"),
        F.max(ts).alias("last_pickup"),
    )


def line_history(df: DataFrame, key: str, day: str, attrs: Sequence[str]) -> DataFrame:
    """How each key's lookup lines changed across landing days.

    One row per ``(key, day)`` with lines: ``lines`` that day, ``variants``
    (distinct attribute tuples) and ``changed``: whether the day's set of tuples
    differs from the key's previous day present (false on its first day).

    Sets are compared without collecting them: every distinct tuple is tagged as
    seen today or on the previous day, and a tuple seen on only one side marks a
    change.  NULL keys form one key.
    """
    tuple_ = F.struct(*[F.col(a) for a in attrs])
    per_day = df.groupBy(key, day).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct(tuple_).cast("bigint").alias("variants"),
    )
    w = Window.partitionBy(key).orderBy(day)
    calendar = per_day.select(
        key, day, F.lag(day).over(w).alias("_prev"), F.lead(day).over(w).alias("_next")
    )
    distinct = df.select(key, day, *attrs).distinct()
    with_next = distinct.alias("t").join(
        calendar.alias("c"),
        F.col(f"t.{key}").eqNullSafe(F.col(f"c.{key}")) & (F.col(f"t.{day}") == F.col(f"c.{day}")),
    )
    today = with_next.select(
        F.col(f"t.{key}").alias(key), F.col(f"t.{day}").alias(day), *[F.col(f"t.{a}").alias(a) for a in attrs],
        F.lit(1).alias("_today"), F.lit(0).alias("_before"),
    )
    carried = with_next.where(F.col("c._next").isNotNull()).select(
        F.col(f"t.{key}").alias(key), F.col("c._next").alias(day), *[F.col(f"t.{a}").alias(a) for a in attrs],
        F.lit(0).alias("_today"), F.lit(1).alias("_before"),
    )
    sides = today.unionByName(carried).groupBy(key, day, *attrs).agg(
        F.max("_today").alias("_t"), F.max("_before").alias("_b")
    )
    changed_days = sides.where(F.col("_t") != F.col("_b")).select(key, day).distinct().withColumn("_diff", F.lit(True))
    out = per_day.alias("p").join(
        calendar.alias("c"),
        F.col(f"p.{key}").eqNullSafe(F.col(f"c.{key}")) & (F.col(f"p.{day}") == F.col(f"c.{day}")),
    ).join(
        changed_days.alias("d"),
        F.col(f"p.{key}").eqNullSafe(F.col(f"d.{key}")) & (F.col(f"p.{day}") == F.col(f"d.{day}")),
        "left",
    )
    changed = F.when(F.col("c._prev").isNull(), F.lit(False)).otherwise(F.coalesce(F.col("d._diff"), F.lit(False)))
    return out.select(
        F.col(f"p.{key}").alias(key), F.col(f"p.{day}").alias(day), F.col("p.lines"), F.col("p.variants"),
        changed.alias("changed"),
    )
