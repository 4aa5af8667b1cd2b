"""The trip analysis: profiles of the trusted trips, the cleaning audit and the two
headline questions (mean fare per month, mean passengers per hour in May 2023).

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame; nothing is collected except the one scalar that picks
the newest landing day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.metrics import mean_by, mean_of_means
from strata.operators.snapshots import line_history, off_period_rows
from strata.operators.snapshots import snapshot_changes as _snapshot_changes
from strata.operators.timeparts import in_month, month_range
from strata.plans import taxi
from strata.session import read_table

# Numeric business columns profiled by ``describe_trip_columns``.
NUMERIC_COLUMNS = [
    "cd_empresa", "qt_passageiros", "vl_total", "vl_distancia_mi", "cd_tarifa", "cd_zona_embarque",
    "cd_zona_desembarque", "cd_pagamento", "vl_tarifa_base", "vl_extra", "vl_mta_tax", "vl_gorjeta",
    "vl_pedagio", "vl_sobretaxa_melhoria", "vl_sobretaxa_congestionamento", "vl_taxa_aeroporto",
]


def fact_trips(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trusted trips of the newest landing day under business names (the fact)."""
    return taxi.load_fact(spark, root)


def monthly_fare_means(fact: DataFrame) -> DataFrame:
    """``(ano, mes, media_vl_total)``: mean trip total per pickup month, ordered."""
    keys = {"ano": F.year(taxi.PICKUP), "mes": F.month(taxi.PICKUP)}
    return mean_by(fact, keys, "vl_total", "media_vl_total")


def monthly_avg_fare(spark: SparkSession, root: str) -> DataFrame:
    """Question 1: mean trip total per calendar month of pickup over cleaned trips."""
    return monthly_fare_means(taxi.load_fact(spark, root))


def mean_of_monthly_fares(spark: SparkSession, root: str) -> DataFrame:
    """Question 1's overall figure: the unweighted mean of the monthly means."""
    return mean_of_means(monthly_fare_means(taxi.load_fact(spark, root)), "media_vl_total", "media_geral_vl_total")


def hourly_passenger_means(fact: DataFrame, year: int = 2023, month: int = 5) -> DataFrame:
    """``(hora, media_qt_passageiros)`` over trips picked up in one calendar month.

    The month is a half-open range on the raw timestamp so it reaches the scan.
    """
    month_rows = in_month(fact, taxi.PICKUP, year, month)
    return mean_by(month_rows, {"hora": F.hour(taxi.PICKUP)}, "qt_passageiros", "media_qt_passageiros")


def hourly_avg_passengers_may(spark: SparkSession, root: str) -> DataFrame:
    """Question 2: mean passengers per trip by hour of pickup, May 2023."""
    return hourly_passenger_means(taxi.load_fact(spark, root))


def strict_clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows under the strict rules: positive fare and passengers, pickup before drop-off."""
    return taxi.fact_from_trusted(taxi.load_trusted(spark, root), taxi.strict_rules())


def duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and whole-row distinct count of the trusted trips."""
    return quality.duplicate_profile(taxi.load_business(spark, root))


def describe_trip_columns(spark: SparkSession, root: str) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max of each numeric column."""
    return quality.describe_columns(taxi.load_business(spark, root), NUMERIC_COLUMNS)


def pickup_time_extent(spark: SparkSession, root: str) -> DataFrame:
    """Trusted trip count with the earliest pickup and the latest drop-off."""
    return quality.time_extent(taxi.load_business(spark, root), taxi.PICKUP, taxi.DROPOFF)


def trip_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of pickup, drop-off, total and passengers."""
    cols = [taxi.PICKUP, taxi.DROPOFF, "vl_total", "qt_passageiros"]
    return quality.null_counts(taxi.load_business(spark, root), cols)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the sanity rules, removed rows and removed percentage."""
    return quality.cleaning_audit(taxi.load_business(spark, root), taxi.sanity_rules())


def time_part_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, min and max of pickup year, month and hour over cleaned trips."""
    return quality.time_part_summary(taxi.load_fact(spark, root), taxi.PICKUP)


def rule_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many trusted trips fail each named cleaning rule."""
    return quality.rule_violation_counts(taxi.load_business(spark, root), taxi.all_rules())


def parse_text_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips landed as text (``trip_text``), newest day, conformed to the trusted schema."""
    day_rows = taxi.landing_day(read_table(spark, root, "trip_text"))
    return taxi.trusted_trips(day_rows, text=True)


def off_period_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly source file of the newest day: trips starting outside the file's month."""
    day_rows = taxi.landing_day(read_table(spark, root, "trip_records"))
    return off_period_rows(day_rows, "source_file", "tpep_pickup_datetime")


def snapshot_changes(spark: SparkSession, root: str, day=None) -> DataFrame:
    """What a landing day (by default the newest) added and removed against the day
    before it, per source file."""
    raw = read_table(spark, root, "trip_records")
    if day is not None:
        raw_days = raw.where(F.col("ingest_date") <= F.lit(day).cast("date"))
    else:
        raw_days = raw
    days = taxi.previous_days(raw_days, 2)
    if not days:
        raise ValueError("no landing day present")
    old = days[1] if len(days) > 1 else None
    return _snapshot_changes(raw, "ingest_date", old, days[0], "source_file")


def zone_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """How each zone's lookup lines changed across landing days."""
    zones = taxi.load_zones(spark, root)
    return line_history(zones, "LocationID", "ingest_date", ["Borough", "Zone", "service_zone"])


def analysis_report(business: DataFrame) -> DataFrame:
    """The whole analysis as one long table ``(section, metric, key, value)``.

    Sections: ``profile`` (rows, distinct rows, NULLs, pickup extent as epoch
    seconds), ``describe`` (count, mean, sample standard deviation, min and max of
    each numeric column, key = column), ``audit`` (the cleaning audit), ``parts``
    (count, minimum and maximum of pickup year, month and hour after cleaning), ``q1`` (monthly means, key
    ``YYYY-MM``, and their unweighted mean) and ``q2`` (May mean passengers by
    hour).  Three passes over the trips: one global aggregate for the profile and
    the audit, one digest grouping for duplicates, and one grouping by (year,
    month, hour) of cleaned trips from which both questions are re-aggregated
    exactly (sums and counts, not means of means).
    """
    rules = taxi.sanity_rules()
    kept = quality.all_rules(rules)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    null_cols = [taxi.PICKUP, taxi.DROPOFF, "vl_total", "qt_passageiros"]
    stats = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                  F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    overall = business.agg(
        *stats,
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in null_cols],
        F.timestamp_diff("SECOND", epoch, F.min(taxi.PICKUP)).alias("first_pickup_epoch"),
        F.timestamp_diff("SECOND", epoch, F.max(taxi.DROPOFF)).alias("last_dropoff_epoch"),
        F.count_if(kept).alias("depois"),
    )
    overall = overall.withColumns(
        {
            "antes": F.col("total_rows"),
            "removidos": F.col("total_rows") - F.col("depois"),
            "perc_removido": F.bround((F.col("total_rows") - F.col("depois")) * 100.0 / F.greatest(F.col("total_rows"), F.lit(1)), 4),
        }
    )
    dup = quality.duplicate_profile(business)
    cells = quality.apply_rules(business, rules).groupBy(
        F.year(taxi.PICKUP).alias("ano"), F.month(taxi.PICKUP).alias("mes"), F.hour(taxi.PICKUP).alias("hora"),
        month_range(taxi.PICKUP, 2023, 5).alias("may"),
    ).agg(
        F.sum(F.col("vl_total").cast("double")).alias("s_total"), F.count("vl_total").alias("n_total"),
        F.sum(F.col("qt_passageiros").cast("double")).alias("s_pass"), F.count("qt_passageiros").alias("n_pass"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    q1 = cells.groupBy("ano", "mes").agg((F.sum("s_total") / F.sum("n_total")).alias("media_vl_total"))
    q1_all = q1.agg(F.avg("media_vl_total").alias("media_geral_vl_total"))
    q2 = cells.where("may").groupBy("hora").agg((F.sum("s_pass") / F.sum("n_pass")).alias("media_qt_passageiros"))
    parts_range = cells.agg(
        F.sum("n_rows").alias("n"),
        *[agg for p in ("ano", "mes", "hora") for agg in (F.min(p).alias(f"{p}_min"), F.max(p).alias(f"{p}_max"))],
    )

    def cell(section: str, metric: str, key, value) -> Column:
        return F.struct(
            F.lit(section).alias("section"), F.lit(metric).alias("metric"), key.alias("key"),
            value.cast("double").alias("value"),
        )

    def rows(df: DataFrame, cells: list) -> DataFrame:
        return df.select(F.inline(F.array(*cells)))

    none = F.lit(None).cast("string")
    profile = ["total_rows", *[f"nulls_{c}" for c in null_cols], "first_pickup_epoch", "last_dropoff_epoch"]
    overall_cells = [cell("profile", c, none, F.col(c)) for c in profile]
    overall_cells += [cell("audit", c, none, F.col(c)) for c in ("antes", "depois", "removidos", "perc_removido")]
    for i, c in enumerate(NUMERIC_COLUMNS):
        for metric, col in (("n", f"n{i}"), ("mean", f"mean{i}"), ("stddev", f"sd{i}"), ("min", f"min{i}"), ("max", f"max{i}")):
            overall_cells.append(cell("describe", metric, F.lit(c), F.col(col)))
    parts = [
        rows(overall, overall_cells),
        rows(dup, [cell("profile", c, none, F.col(c)) for c in ("distinct_rows", "duplicate_rows")]),
        rows(q1, [cell("q1", "media_vl_total", F.format_string("%04d-%02d", "ano", "mes"), F.col("media_vl_total"))]),
        rows(q1_all, [cell("q1", "media_geral_vl_total", none, F.col("media_geral_vl_total"))]),
        rows(q2, [cell("q2", "media_qt_passageiros", F.col("hora").cast("string"), F.col("media_qt_passageiros"))]),
        rows(parts_range, [
            cell("parts", metric, F.lit(p), F.col(col))
            for p in ("ano", "mes", "hora")
            for metric, col in (("n", "n"), ("min", f"{p}_min"), ("max", f"{p}_max"))
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trip_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """The analysis end to end over the newest landing day of ``trip_records``."""
    return analysis_report(taxi.load_business(spark, root))
