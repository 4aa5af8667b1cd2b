"""Star-schema modelling: coded dimensions, a lookup dimension, the calendar,
gap-free surrogate keys and the joins that attach dimensions to the fact.

Dimensions are deduplicated first (partial aggregation on the executors), so the
steps that need one ordered pass only ever see one row per code.  Joins attach
dimensions by broadcast only after materialising the dimension and checking its
row count; beyond the limit they fall back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import reliable_checkpoint

# A dimension is broadcast to every task only when it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1..n, gap-free, in the total order ``order_by`` (restarting
    for each value of the ``within`` columns).

    The ordered rows are range-partitioned by ``orderBy`` and written to the shared
    checkpoint folder, so their partitions are fixed.  Each partition's size and
    first row id then give its offset (one small row per partition and group,
    broadcast), and every row is numbered where it lies: no single task ever holds
    all rows.
    """
    groups = [F.col(c) for c in within]
    ordered = reliable_checkpoint(df.orderBy(*groups, *order_by))
    with_id = ordered.withColumn("_rid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_rid", 33)
    )
    keys = ["_part", *within]
    sizes = with_id.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    alias = {k: f"_off{i}" for i, k in enumerate(keys)}
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(alias[k]))
    renamed = offsets.select(*[F.col(k).alias(a) for k, a in alias.items()], "_first", "_before")
    numbered = with_id.join(F.broadcast(renamed), cond).withColumn(
        name, (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_rid", "_part", "_first", "_before", *alias.values())


def dimension(df: DataFrame, key: str, attrs: Sequence[str], sk: str) -> DataFrame:
    """Distinct observed ``(key, *attrs)`` rows numbered by ``key`` then ``attrs``,
    NULL first, as ``(sk, key, *attrs)``."""
    distinct = df.select(key, *attrs).distinct()
    order = [F.col(c).asc_nulls_first() for c in (key, *attrs)]
    return number_rows(distinct, order, sk).select(sk, key, *attrs)


def lookup_dimension(
    df: DataFrame,
    key: str,
    attrs: Sequence[str],
    sk: str,
    prefer: Sequence[str],
) -> DataFrame:
    """One row per ``key`` (NULL is one key) from a lookup with several lines per key.

    The line kept is the greatest by ``prefer`` and then by ``attrs`` (exact text,
    code point order).  Rows are numbered by ``key``, NULL first.
    """
    best = F.max(F.struct(*[F.col(c) for c in (*prefer, *attrs)])).alias("_best")
    one = df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])
    return number_rows(one, [F.col(key).asc_nulls_first()], sk).select(sk, key, *attrs)


def calendar_bounds(df: DataFrame, start_ts: str, end_ts: str) -> DataFrame:
    """1 January of the earliest ``start_ts`` year to 31 December of the latest
    ``end_ts`` year; NULL when no time is present."""
    return df.agg(F.min(start_ts).alias("_lo"), F.max(end_ts).alias("_hi")).select(
        F.make_date(F.year("_lo"), F.lit(1), F.lit(1)).alias("dt_inicio"),
        F.make_date(F.year("_hi"), F.lit(12), F.lit(31)).alias("dt_fim"),
    )


def dim_calendar(bounds: DataFrame) -> DataFrame:
    """One row per day from ``dt_inicio`` to ``dt_fim`` inclusive, with year, month,
    day, quarter and ``ano*100+mes``.  No rows for NULL or reversed bounds."""
    ok = F.col("dt_inicio").isNotNull() & F.col("dt_fim").isNotNull() & (F.col("dt_fim") >= F.col("dt_inicio"))
    days = bounds.select(
        F.explode(F.when(ok, F.sequence("dt_inicio", "dt_fim", F.expr("INTERVAL 1 DAY")))).alias("dt_calendario")
    )
    d = F.col("dt_calendario")
    return days.select(
        d,
        F.year(d).alias("ano"),
        F.month(d).alias("mes"),
        F.dayofmonth(d).alias("dia"),
        F.quarter(d).alias("trimestre"),
        (F.year(d) * 100 + F.month(d)).alias("ano_mes"),
    )


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise a dimension once and mark it for broadcast when it is small enough.

    The row count is read from the materialised copy, so the size bound is measured,
    not guessed; a larger dimension is joined by shuffle instead.
    """
    fixed = reliable_checkpoint(dim)
    return F.broadcast(fixed) if fixed.count() <= max_rows else fixed


def attach(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    take: dict[str, str],
    max_rows: int = BROADCAST_MAX_ROWS,
    checked: bool | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``fact_key <=> dim_key`` (NULL matches NULL) and add the
    dimension columns ``take`` (dimension name -> output name).

    The dimension must hold one row per key, so the fact's row count is unchanged.
    ``checked`` tells that the caller already materialised the dimension and
    measured it: True broadcasts it, False joins by shuffle; by default it is
    materialised and measured here.
    """
    picked = dim.select(F.col(dim_key).alias("_dk"), *[F.col(src).alias(dst) for src, dst in take.items()])
    if checked is None:
        small = checked_broadcast(picked, max_rows)
    else:
        small = F.broadcast(picked) if checked else picked
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return fact.join(small, key.eqNullSafe(F.col("_dk")), "left").drop("_dk")


def star_join(
    fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str, dict[str, str]]], checked: bool | None = None
) -> DataFrame:
    """Attach several coded dimensions: each item is ``(dim, fact_key, dim_key, take)``."""
    out = fact
    for dim, fact_key, dim_key, take in dims:
        out = attach(out, dim, fact_key, dim_key, take, checked=checked)
    return out


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str], attrs: Sequence[str]) -> DataFrame:
    """Use one dimension in several roles: ``roles`` maps a fact key to the suffix of
    the attached columns (``attr + '_' + suffix``).  Unknown ids keep NULL labels."""
    small = checked_broadcast(dim.select(dim_key, *attrs))
    out = fact
    for fact_key, suffix in roles.items():
        role = small.select(F.col(dim_key).alias("_dk"), *[F.col(a).alias(f"{a}_{suffix}") for a in attrs])
        out = out.join(role, F.col(fact_key).eqNullSafe(F.col("_dk")), "left").drop("_dk")
    return out


def calendar_join(fact: DataFrame, calendar: DataFrame, ts: str) -> DataFrame:
    """Attach the calendar row of the date of ``ts``."""
    attrs = [c for c in calendar.columns if c != "dt_calendario"]
    with_date = fact.withColumn("dt_calendario", F.to_date(ts))
    return attach(with_date, calendar, "dt_calendario", "dt_calendario", {a: a for a in attrs})


def slice_fact(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, predicate: Column) -> DataFrame:
    """Fact rows whose ``fact_key`` matches a dimension row passing ``predicate``.

    A semi join: rows are never multiplied, even if the dimension repeats a key.
    """
    keys = checked_broadcast(dim.where(predicate).select(F.col(dim_key).alias("_dk")).distinct())
    return fact.join(keys, F.col(fact_key).eqNullSafe(F.col("_dk")), "left_semi")
