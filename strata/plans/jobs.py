"""Jobs that write the lake's layers, and the SQL and catalog services over them.

Each job replaces what it writes (per table, or per landing day), so running a
stage again after a stop gives the same tables; nothing reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import questions, sqlstar
from strata.operators.star import dim_calendar
from strata.plans import taxi
from strata.session import read_table, work_dir
from strata.sources import catalog, lake
from strata.sources import warehouse as wh

TRUSTED_TRIPS = "yellow_tripdata"
TRUSTED_ZONES = "taxi_zone"
FACT = "ft_corrida_taxi"
STAR_TABLES = [FACT, *(name for name, *_ in taxi.CODED_DIMENSIONS), "dim_zona", "dim_calendario"]
#: Schema under which queries may name the star's tables.
STAR_SCHEMA = "refined"


def trusted_trips_job(landed: DataFrame, out_root: str, day=None, text: bool = False) -> DataFrame:
    """Conform one landing day of trips and replace the trusted trips table.

    ``landed`` holds landed rows with ``ingest_date``; the day is ``day`` or the
    newest present.  Returns the table read back.
    """
    trusted = taxi.trusted_trips(taxi.landing_day(landed, day), text=text)
    paths = lake.write_tables({TRUSTED_TRIPS: trusted}, out_root, "trusted")
    return landed.sparkSession.read.parquet(paths[TRUSTED_TRIPS])


def trusted_zones_job(landed: DataFrame, out_root: str) -> DataFrame:
    """Type the zone lookup lines of every landing day and replace the trusted zones table."""
    paths = lake.write_tables({TRUSTED_ZONES: taxi.trusted_zones(landed)}, out_root, "trusted")
    return landed.sparkSession.read.parquet(paths[TRUSTED_ZONES])


def star_tables(trusted: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """The fact and six dimensions; dimensions and calendar come from unfiltered trips."""
    dims, bounds = taxi.coded_dimensions(taxi.business_trips(trusted))
    tables = {FACT: taxi.fact_from_trusted(trusted), **dims}
    tables["dim_zona"] = taxi.zone_dimension(zones)
    tables["dim_calendario"] = dim_calendar(bounds)
    return tables


def refined_star_job(trusted: DataFrame, zones: DataFrame, out_root: str) -> dict[str, str]:
    """Write the seven refined tables, each replacing its previous version; returns paths."""
    return lake.write_tables(star_tables(trusted, zones), out_root, "refined")


# ---------------------------------------------------------------------------
# Jobs over the landed tables of a folder (``trip_records`` and ``taxi_zones``)


def build_trusted_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trusted-zone job: newest landing day of ``trip_records`` -> trusted trips table."""
    return trusted_trips_job(read_table(spark, root, "trip_records"), out or work_dir(spark, "lake"))


def build_trusted_zones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trusted-zone job for the lookup: every landed day of ``taxi_zones`` -> trusted zones."""
    return trusted_zones_job(read_table(spark, root, "taxi_zones"), out or work_dir(spark, "lake"))


def build_star(spark: SparkSession, root: str, out: str | None = None) -> dict[str, str]:
    """Trusted and refined layers from the landed tables; returns the refined paths."""
    target = out or work_dir(spark, "lake")
    trusted = trusted_trips_job(read_table(spark, root, "trip_records"), target)
    zones = trusted_zones_job(read_table(spark, root, "taxi_zones"), target)
    return refined_star_job(trusted, zones, target)


def build_refined_star(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Refined-zone job: write the star and report each table's rows read back."""
    return lake.row_counts(spark, build_star(spark, root, out))


def fact_trips_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The refined fact, written to the refined layer and read back."""
    target = out or work_dir(spark, "lake")
    trusted = taxi.trusted_trips(taxi.landing_day(read_table(spark, root, "trip_records")))
    paths = lake.write_tables({FACT: taxi.fact_from_trusted(trusted)}, target, "refined")
    return spark.read.parquet(paths[FACT])


def dim_zone_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The zone dimension, written to the refined layer and read back."""
    target = out or work_dir(spark, "lake")
    paths = lake.write_tables({"dim_zona": taxi.zone_dimension(taxi.load_zones(spark, root))}, target, "refined")
    return spark.read.parquet(paths["dim_zona"])


def dim_calendar_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The calendar dimension, written to the refined layer and read back."""
    target = out or work_dir(spark, "lake")
    paths = lake.write_tables({"dim_calendario": taxi.calendar(taxi.load_business(spark, root))}, target, "refined")
    return spark.read.parquet(paths["dim_calendario"])


def register_lake_catalog(spark: SparkSession, root: str, layer: str = "refined", out: str | None = None) -> DataFrame:
    """Build the lake, register one layer's tables in the catalog and report their columns."""
    target = out or work_dir(spark, "lake")
    if layer == "refined":
        paths = build_star(spark, root, target)
    elif layer == "trusted":
        trusted_trips_job(read_table(spark, root, "trip_records"), target)
        trusted_zones_job(read_table(spark, root, "taxi_zones"), target)
        paths = {n: f"{target}/trusted/{n}" for n in (TRUSTED_TRIPS, TRUSTED_ZONES)}
    elif layer == "landing":
        trips = taxi.landing_day(read_table(spark, root, "trip_records"))
        lake.write_snapshot(trips.drop("ingest_date"), f"{target}/landing", "trips", taxi.newest_day(trips))
        zones = taxi.landing_day(read_table(spark, root, "taxi_zones"))
        lake.write_snapshot(zones.drop("ingest_date"), f"{target}/landing", "zones", taxi.newest_day(zones), fmt="csv")
        return register_landing(spark, f"{target}/landing", target)
    else:
        raise ValueError(f"no layer named {layer}")
    return catalog.register_layer(spark, layer, paths, f"{target}/catalog/{layer}.db")


def register_landing(spark: SparkSession, landing_root: str, out: str) -> DataFrame:
    """Register the landed trip and zone snapshots (partitioned by day) as tables."""
    rows = catalog.register_layer(
        spark, "landing", {"trips": f"{landing_root}/trips"}, f"{out}/catalog/landing.db",
        partitioned={"trips": True},
    )
    zones = catalog.register_layer(
        spark, "landing", {"zones": f"{landing_root}/zones"}, f"{out}/catalog/landing.db", fmt="csv",
        partitioned={"zones": True},
    )
    return rows.unionByName(zones)


# ---------------------------------------------------------------------------
# SQL over the star

# Example read-only question over the star: revenue and trips per vendor label and
# pickup month between two dates given as parameters.
REVENUE_BY_VENDOR_SQL = """
SELECT v.ds_empresa, c.ano, c.mes, COUNT(*) AS corridas, SUM(f.vl_total) AS receita
FROM ft_corrida_taxi f
JOIN dim_empresa v ON v.cd_empresa <=> f.cd_empresa
JOIN dim_calendario c ON c.dt_calendario = CAST(f.ts_inicio_corrida AS DATE)
WHERE f.ts_inicio_corrida >= CAST(%(inicio)s AS TIMESTAMP_NTZ)
  AND f.ts_inicio_corrida < CAST(%(fim)s AS TIMESTAMP_NTZ)
GROUP BY v.ds_empresa, c.ano, c.mes
ORDER BY c.ano, c.mes, receita DESC, v.ds_empresa
"""


def register_star(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Expose the star's tables to SQL; returns their names, the only ones a query may read."""
    sqlstar.register_tables(lake.read_tables(spark, paths))
    return list(paths)


def query_star_sql(
    spark: SparkSession,
    root: str,
    sql: str = REVENUE_BY_VENDOR_SQL,
    params: dict | None = None,
    max_rows: int = 50,
    out: str | None = None,
) -> DataFrame:
    """Run one read-only parameterised query over the written star, capped at ``max_rows``."""
    tables = register_star(spark, build_star(spark, root, out))
    args = params if params is not None else {"inicio": "2023-01-01", "fim": "2023-06-01"}
    return sqlstar.read_only_query(spark, sql, args, max_rows, tables, STAR_SCHEMA)


def run_generated_sql(spark: SparkSession, root: str, max_rows: int = 50, out: str | None = None) -> DataFrame:
    """Run every accepted generated query of the SQL replies against the written star.

    Returns one row per SQL reply: its screening status and, for accepted ones,
    ``ok`` with the result's columns and rows (JSON, at most ``max_rows``, with ``truncated``
    true if there were more) or the error.
    """
    tables = register_star(spark, build_star(spark, root, out))
    screened = questions.screen_queries(read_table(spark, root, "model_replies"))
    accepted = screened.where(F.col("status") == "ok")
    results = sqlstar.run_queries(spark, accepted, tables, max_rows, schema=STAR_SCHEMA)
    joined = screened.join(results, ["sql", "params"], "left")
    return joined.select("reply_id", "request_id", "sql", "params", "status", "ok", "columns", "rows", "truncated", "error")


def daily_refresh_run(
    spark: SparkSession,
    trip_uri_template: str,
    zone_csv_uri: str,
    lake_root: str,
    day,
    warehouse: dict | None = None,
    text: bool = False,
) -> DataFrame:
    """Full reload of one ingest ``day``: land, conform, build the star and load the warehouse.

    Each stage starts only after the previous one returned, and every stage
    replaces what it writes (the day's landing folder, whole trusted and refined
    tables, truncated warehouse tables), so rerunning ``day`` after a stop yields
    the same tables and counts.  ``warehouse`` holds ``url`` and ``properties``;
    without it the warehouse stage is skipped.  Returns ``(layer, table_name, rows)``.
    """
    def landing_rows(counted: DataFrame, name: str) -> DataFrame:
        return counted.select(F.lit("landing").alias("layer"), F.lit(name).alias("table_name"), F.col("rows").cast("bigint"))

    landing = f"{lake_root}/landing"
    landed = lake.land_monthly(spark, trip_uri_template, landing, day, text=text)
    zones_landed = lake.land_lookup(spark, zone_csv_uri, landing, day)
    trusted = trusted_trips_job(lake.read_snapshot(spark, landing, "trips", day), lake_root, day, text=text)
    zones = trusted_zones_job(lake.read_history(spark, landing, "zones", fmt="csv"), lake_root)
    refined = refined_star_job(trusted, zones, lake_root)
    parts = [
        landing_rows(landed.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")), TRUSTED_TRIPS),
        landing_rows(zones_landed.agg(F.count(F.lit(1)).alias("rows")), TRUSTED_ZONES),
        lake.row_counts(spark, {n: f"{lake_root}/trusted/{n}" for n in (TRUSTED_TRIPS, TRUSTED_ZONES)}, "trusted"),
        lake.row_counts(spark, refined, "refined"),
    ]
    if warehouse:
        loaded = wh.load_warehouse(lake.read_tables(spark, refined), warehouse["url"], warehouse.get("properties", {}), FACT)
        parts.append(loaded.select(F.lit("warehouse").alias("layer"), "table_name", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
