"""Reports over the written lake: they read the trusted and refined tables back, not the raw trips."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.quality import apply_rules, row_digest
from strata.plans import jobs, taxi
from strata.session import read_table, stored, work_dir
from strata.sources import lake

HOUR = 3_600_000_000  # microseconds
PERIOD_START = "2023-01-01"
PERIOD_HOURS = 150 * 24  # to 2023-05-30 23:00, the last full hour before the fact's window ends

# Checks of fact codes: name, fact column, dimension, dimension column.
CODE_CHECKS = [
    ("vendor", "cd_empresa", "dim_empresa", "cd_empresa"),
    ("rate", "cd_tarifa", "dim_tarifa", "cd_tarifa"),
    ("payment", "cd_pagamento", "dim_pagamento", "cd_pagamento"),
    ("store_forward", "fl_transmissao", "dim_transmissao", "fl_transmissao"),
    ("pickup_zone", "cd_zona_embarque", "dim_zona", "cd_zona"),
    ("dropoff_zone", "cd_zona_desembarque", "dim_zona", "cd_zona"),
    ("calendar", "_dia", "dim_calendario", "dt_calendario"),
]


def _written_fact(spark: SparkSession, root: str, target: str) -> DataFrame:
    return spark.read.parquet(jobs.build_star(spark, root, target)[jobs.FACT])


# ---------------------------------------------------------------------------
# Taxis in service


def _period_micros(ts: str) -> Column:
    """Microseconds of wall-clock time since the period began; no time zone is involved."""
    seconds = F.date_diff(F.to_date(ts), F.lit(PERIOD_START).cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(ts)) * 1_000_000).cast("long")


def trips_in_progress(fact: DataFrame) -> DataFrame:
    """Trips in progress per company and clock hour: how many, the most at one moment, and their minutes.

    A trip runs from its start, inclusive, to its end, exclusive; those without an end after
    their start are left out.  Starts and ends at the same moment are netted before the
    running sum, so that sum covers one hour's distinct moments, however many trips there are.
    """
    spans = fact.select("cd_empresa", _period_micros(taxi.PICKUP).alias("start"), _period_micros(taxi.DROPOFF).alias("end")).where("start < end")
    inside = spans.select("cd_empresa", F.greatest("start", F.lit(0)).alias("start"), F.least("end", F.lit(PERIOD_HOURS * HOUR)).alias("end")).where("start < end")
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    pieces = inside.withColumn("hour", F.explode(hours)).select(
        "cd_empresa", "hour", F.greatest("start", F.col("hour") * HOUR).alias("start"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end")
    )

    def event(at: str, change: int, trips: int, micros: Column) -> Column:
        return F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(trips).alias("trips"), micros.cast("long").alias("micros"))

    events = pieces.select("cd_empresa", "hour", F.inline(F.array(event("start", 1, 1, F.col("end") - F.col("start")), event("end", -1, 0, F.lit(0)))))
    moments = events.groupBy("cd_empresa", "hour", "at").agg(*[F.sum(c).alias(c) for c in ("change", "trips", "micros")])
    running = Window.partitionBy("cd_empresa", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("running", F.sum("change").over(running))
        .groupBy("cd_empresa", "hour")
        .agg(F.sum("trips").alias("corridas"), F.max("running").alias("pico"), (F.sum("micros") / 60_000_000).alias("ocupacao_min"))
        .select(
            "cd_empresa",
            (F.lit(PERIOD_START).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))).alias("hora"),
            "corridas",
            "pico",
            "ocupacao_min",
        )
    )


def fleet_in_service(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many of each company's taxis carry passengers at once, hour by hour."""
    return trips_in_progress(_written_fact(spark, root, out or work_dir(spark, "lake")))


# ---------------------------------------------------------------------------
# Outlying fares


def mark_fare_outliers(fact: DataFrame) -> DataFrame:
    """``fact`` with ``discrepante``: whether a trip's total lies outside its rate's quartile fences.

    The quartiles are exact: trips are counted per rate and amount in cents first, and only
    those counts are ordered.  The fences lie 1.5 quartile ranges beyond the quartiles.
    """
    amount = F.floor(F.col("vl_total").cast("double") * 100 + 0.5)
    counts = fact.where("vl_total is not null").groupBy("cd_tarifa", amount.alias("amount")).agg(F.count(F.lit(1)).alias("n"))
    rate = Window.partitionBy("cd_tarifa")
    up_to = F.sum("n").over(rate.orderBy("amount").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select("cd_tarifa", "amount", up_to.alias("up_to"), F.sum("n").over(rate).alias("all"))
    quartiles = ranked.groupBy(F.col("cd_tarifa").alias("_rate")).agg(
        F.min(F.when(4 * F.col("up_to") >= F.col("all"), F.col("amount"))).alias("_q1"),
        F.min(F.when(4 * F.col("up_to") >= 3 * F.col("all"), F.col("amount"))).alias("_q3"),
    )
    reach = 3 * (F.col("_q3") - F.col("_q1"))
    outside = (2 * amount < 2 * F.col("_q1") - reach) | (2 * amount > 2 * F.col("_q3") + reach)
    joined = fact.join(stored(quartiles, "quartiles"), F.equal_null("cd_tarifa", "_rate"), "left")
    return joined.select(*fact.columns, F.coalesce(outside, F.lit(False)).alias("discrepante"))


def set_aside_fare_outliers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write trips with outlying totals to ``review/ft_corrida_discrepante`` and return the monthly
    mean fare with and without them.  The fact stays as it is."""
    target = out or work_dir(spark, "lake")
    marked = mark_fare_outliers(_written_fact(spark, root, target))
    lake.write_tables({"ft_corrida_discrepante": marked.where("discrepante").drop("discrepante")}, target, "review")
    total = F.col("vl_total").cast("double")
    return marked.groupBy(F.year(taxi.PICKUP).alias("ano"), F.month(taxi.PICKUP).alias("mes")).agg(
        F.count(F.lit(1)).alias("corridas"),
        F.count_if("discrepante").alias("discrepantes"),
        F.avg(total).alias("media_vl_total"),
        F.avg(F.when(~F.col("discrepante"), total)).alias("media_sem_discrepantes"),
    )


# ---------------------------------------------------------------------------
# Every landing day


def write_daily_facts(landed: DataFrame, path: str) -> DataFrame:
    """Clean the trips of every landing day in ``landed`` and store each day's fact in a folder of its own.

    Only the folders of the days in ``landed`` are replaced.  Returns all stored days.
    """
    trusted = taxi.trusted_trips(landed.where("ingest_date is not null"), keep=["ingest_date"])
    renamed = trusted.select(*[F.col(old).alias(new) for old, new in taxi.FACT_NAMES.items()], "ingest_date")
    fact = apply_rules(renamed, taxi.sanity_rules())
    fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(path)
    return landed.sparkSession.read.schema(fact.schema).parquet(path)


def restated_months(facts: DataFrame, days: DataFrame) -> DataFrame:
    """Monthly fares by landing day, beside the mean that the previous of ``days`` gave for the month."""
    total = F.col("vl_total").cast("double")
    monthly = stored(
        facts.groupBy("ingest_date", F.year(taxi.PICKUP).alias("ano"), F.month(taxi.PICKUP).alias("mes")).agg(
            F.count(F.lit(1)).alias("corridas"), F.sum(total).alias("receita"), F.avg(total).alias("media_vl_total")
        ),
        "monthly-fares",
    )
    order = days.distinct().select("ingest_date", F.lag("ingest_date").over(Window.orderBy("ingest_date")).alias("previous"))
    before = monthly.select(F.col("ingest_date").alias("previous"), "ano", "mes", F.col("media_vl_total").alias("media_anterior"))
    return monthly.join(order, "ingest_date").join(before, ["previous", "ano", "mes"], "left").select(*monthly.columns, "media_anterior")


def reprocess_landing_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the fact of every landing day and show how later days restated the monthly fares."""
    landed = read_table(spark, root, "trip_records")
    facts = write_daily_facts(landed, f"{out or work_dir(spark, 'lake')}/history/{jobs.FACT}")
    return restated_months(facts, landed.select("ingest_date").where("ingest_date is not null"))


# ---------------------------------------------------------------------------
# Checks before loading


def _missing_codes(fact: DataFrame, star: Mapping[str, DataFrame]) -> DataFrame:
    """One row of counts: fact rows, those whose code each dimension lacks, and those with times out of order."""
    marked = fact.withColumn("_dia", F.to_date(taxi.PICKUP))
    for name, column, table, key in CODE_CHECKS:
        keys = star[table].select(F.col(key).alias("_key")).distinct().withColumn(f"_{name}", F.lit(True))
        marked = marked.join(keys, F.equal_null(column, "_key"), "left").drop("_key")
    in_order = F.coalesce(F.col(taxi.PICKUP) <= F.col(taxi.DROPOFF), F.col(taxi.PICKUP).isNull() & F.col(taxi.DROPOFF).isNotNull())
    return marked.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(F.col(f"_{name}").isNull()).alias(name) for name, *_ in CODE_CHECKS],
        F.count_if(~in_order).alias("time_order"),
    )


def audit_tables(trusted: DataFrame, zones: DataFrame, star: Mapping[str, DataFrame]) -> DataFrame:
    """Compare written tables with each other: one row per check with the rows ``checked`` and ``failed``.

    Codes of the fact must be in their dimensions, dimensions must not repeat a code, zones must
    be in the zone dimension, and the fact must hold the cleaned trusted trips, row for row.
    """
    fact = star[jobs.FACT]
    names = [name for name, *_ in CODE_CHECKS] + ["time_order"]
    rows = [F.struct(F.lit(name).alias("check"), F.col("checked"), F.col(name).alias("failed")) for name in names]
    of_fact = _missing_codes(fact, star).select(F.inline(F.array(*rows)))

    keys = dict((table, key) for _, _, table, key in CODE_CHECKS)
    repeats = None
    for table, key in keys.items():
        counted = star[table].groupBy(key).agg(F.count(F.lit(1)).alias("n")).select("n")
        repeats = counted if repeats is None else repeats.union(counted)
    unique = repeats.agg(F.sum("n").alias("checked"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("failed"))

    known = star["dim_zona"].select(F.col("cd_zona").alias("_key")).distinct().withColumn("_known", F.lit(True))
    zone = zones.join(known, F.equal_null("LocationID", "_key"), "left").agg(F.count(F.lit(1)).alias("checked"), F.count_if(F.col("_known").isNull()).alias("failed"))

    sides = [(taxi.fact_from_trusted(trusted), 1, 0), (fact.select(*taxi.FACT_COLUMNS), 0, 1)]
    expected, written = [df.select(row_digest(df).alias("row"), F.lit(a).alias("expected"), F.lit(b).alias("written")) for df, a, b in sides]
    both = expected.union(written).groupBy("row").agg(F.sum("expected").alias("expected"), F.sum("written").alias("written"))
    zero = F.lit(0).cast("long")
    differences = both.agg(
        F.sum("expected").alias("expected"),
        F.sum("written").alias("written"),
        F.sum(F.greatest(F.col("expected") - F.col("written"), zero)).alias("missing"),
        F.sum(F.greatest(F.col("written") - F.col("expected"), zero)).alias("extra"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("fact_missing").alias("check"), F.col("expected").alias("checked"), F.col("missing").alias("failed")),
                F.struct(F.lit("fact_extra").alias("check"), F.col("written").alias("checked"), F.col("extra").alias("failed")),
            )
        )
    )
    named = lambda df, name: df.select(F.lit(name).alias("check"), "checked", "failed")
    checks = of_fact.union(named(unique, "unique_codes")).union(named(zone, "zone_missing")).union(differences)
    return checks.select("check", *[F.coalesce(c, zero).alias(c) for c in ("checked", "failed")])


def audit_written_lake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the lake's trusted and refined tables and check them against each other."""
    target = out or work_dir(spark, "lake")
    star = lake.read_tables(spark, jobs.build_star(spark, root, target))
    return audit_tables(*[spark.read.parquet(f"{target}/trusted/{n}") for n in (jobs.TRUSTED_TRIPS, jobs.TRUSTED_ZONES)], star)
