"""Refresh the trusted and refined layers whenever a new landing day arrives.

Every landing day repeats all months, so a refresh must replace the layers from
the newest complete snapshot instead of appending the arrived rows.  The landed
trip folder is read as a file stream, whose batches do the work.

Each day gets a lake folder of its own, ``versions/<day>``, and becomes the current
one by a single step: the marker file written after its last table.  So a reader sees
the old star or the new one, never a mixture.  A run that stops anywhere before the marker leaves
the old version current, and the batch, run again, replaces what it had written.  A published day
isn't built again, and a late older day never replaces a newer one.  Older versions stay
for those still reading them; delete them when no reader needs them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata.plans import jobs
from strata.sources import lake

PUBLISHED = "_PUBLISHED"


def _files(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match ``pattern``, from folder listings alone."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found]


def complete_days(spark: SparkSession, landing_root: str, dataset: str = "trips") -> list[_dt.date]:
    """Landing days of ``dataset`` whose write has committed (their ``_SUCCESS`` marker exists), oldest first."""
    days = []
    for file in _files(spark, f"{landing_root}/{dataset}/year=*/month=*/day=*/_SUCCESS"):
        parts = dict(p.split("=", 1) for p in file.split("/") if "=" in p)
        days.append(_dt.date(int(parts["year"]), int(parts["month"]), int(parts["day"])))
    return sorted(set(days))


def published_days(spark: SparkSession, lake_root: str) -> list[_dt.date]:
    """Ingest days whose lake version is complete, oldest first."""
    return sorted(_dt.date.fromisoformat(file.split("/")[-2]) for file in _files(spark, f"{lake_root}/versions/*/{PUBLISHED}"))


def version_path(lake_root: str, day: _dt.date) -> str:
    return f"{lake_root.rstrip('/')}/versions/{day.isoformat()}"


def current_lake(spark: SparkSession, lake_root: str) -> str:
    """Folder of the newest complete version, with its ``trusted`` and ``refined`` tables."""
    days = published_days(spark, lake_root)
    if not days:
        raise FileNotFoundError(f"no published version under {lake_root}")
    return version_path(lake_root, days[-1])


def refresh_day(spark: SparkSession, landing_root: str, lake_root: str, day: _dt.date, zones: DataFrame) -> None:
    """Build trusted trips and the refined star from the landed snapshot of ``day``, then publish them."""
    version = version_path(lake_root, day)
    landed = lake.read_snapshot(spark, landing_root, "trips", day)
    trusted = jobs.trusted_trips_job(landed, version, day)
    trusted_zones = jobs.trusted_zones_job(zones, version)
    jobs.refined_star_job(trusted, trusted_zones, version)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/{PUBLISHED}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()


def refresh_on_arrival(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    checkpoint: str,
    zones: DataFrame,
    files_per_batch: int | None = None,
) -> None:
    """Process every landing day that has arrived under ``landing_root/trips`` and stop.

    ``zones`` holds the landed zone lookup lines (all days).  Runs with
    ``availableNow``, so a scheduler can start it on each arrival; the checkpoint
    folder ``checkpoint`` makes restarts resume with the batch where the last run stopped.
    Read the result below ``current_lake``.
    """
    source = f"{landing_root}/trips"
    schema = spark.read.option("basePath", source).parquet(source).schema
    reader = spark.readStream.schema(schema).option("basePath", source)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def catch_up(*_) -> None:
        complete, published = complete_days(spark, landing_root), published_days(spark, lake_root)
        if complete and (not published or complete[-1] > published[-1]):
            refresh_day(spark, landing_root, lake_root, complete[-1], zones)

    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(catch_up)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A day may commit after the batch that saw its files.
    catch_up()
