"""Landing snapshots and lake tables.

A landing snapshot is one folder per ingest day, ``year=YYYY/month=MM/day=DD``
(zero padded).  Writing a day overwrites that day's folder only, so a rerun of a
day replaces it and other days stay; reading all days uses partition discovery.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.conform import stringify

# CSV options that keep text exactly: no trimming on write or read, header row,
# values that span lines allowed.  A missing value is written as an unquoted empty
# field and an empty text as a quoted one; on read only the unquoted empty field
# is NULL (the NUL character stands in as the null marker, so "" stays text).  A quote
# within a value is doubled.
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}
CSV_READ = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "inferSchema": "false",
    "nullValue": "\u0000",
    "escape": '"',
}


def _day(day: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(day) if isinstance(day, str) else day


def snapshot_path(root: str, dataset: str, day: _dt.date | str) -> str:
    """Folder of one ingest day of a landed dataset."""
    d = _day(day)
    return f"{root.rstrip('/')}/{dataset}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"


def write_snapshot(df: DataFrame, root: str, dataset: str, day, fmt: str = "parquet") -> str:
    """Write ``df`` as the ingest day ``day`` of ``dataset``, replacing only that day."""
    path = snapshot_path(root, dataset, day)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE)
    writer.save(path)
    return path


def read_snapshot(spark: SparkSession, root: str, dataset: str, day, fmt: str = "parquet") -> DataFrame:
    """Exactly one ingest day of ``dataset``, with ``ingest_date``; fails if the day is missing."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    return reader.load(snapshot_path(root, dataset, day)).withColumn("ingest_date", F.lit(_day(day)))


def read_history(spark: SparkSession, root: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    """Every ingest day of ``dataset``, data columns as stored plus ``ingest_date``."""
    base = f"{root.rstrip('/')}/{dataset}"
    reader = spark.read.format(fmt).option("basePath", base)
    if fmt == "csv":
        reader = reader.options(**CSV_READ)
    df = reader.load(base)
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return df.withColumn("ingest_date", day).drop("year", "month", "day")


def land_monthly(
    spark: SparkSession,
    uri_template: str,
    root: str,
    day,
    year: int = 2023,
    months: Iterable[int] = range(1, 6),
    text: bool = False,
    dataset: str = "trips",
) -> DataFrame:
    """Land one file per month into the snapshot of ``day``.

    ``uri_template`` is formatted with ``year`` and ``month`` (e.g.
    ``.../yellow_tripdata_{year}-{month:02d}.parquet``).  Every month file must
    exist, else the run fails before anything is written.  Rows keep their
    repeats and gain ``source_file``, the file's name.  With ``text`` every value
    is written as text, missing values as the tokens ``nan``, ``None`` or ``NaT``.
    Returns ``(file_name, ingest_date, rows)`` for every file, counted in the landed day.
    """
    parts, names = [], []
    for month in months:
        uri = uri_template.format(year=year, month=month)
        name = uri.rstrip("/").rsplit("/", 1)[-1]
        df = spark.read.parquet(uri)
        df = df.drop(*[c for c in df.columns if c.lower() in ("source_file", "ingest_date")])
        if text:
            df = stringify(df, tokens=True)
        names.append(name)
        parts.append(df.withColumn("source_file", F.lit(name)))
    if not parts:
        raise ValueError("no months to land")
    landed = parts[0]
    for p in parts[1:]:
        landed = landed.unionByName(p, allowMissingColumns=True)
    write_snapshot(landed, root, dataset, day)
    counts = read_snapshot(spark, root, dataset, day).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    files = spark.createDataFrame([(name, _day(day)) for name in names], "file_name string, ingest_date date")
    return files.join(counts, files["file_name"] == counts["source_file"], "left").select(
        "file_name", "ingest_date", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def land_lookup(spark: SparkSession, uri: str, root: str, day, dataset: str = "zones") -> DataFrame:
    """Land a CSV lookup with header into the snapshot of ``day``, every value kept as
    exact text (padding, case, non-ASCII, and ``N/A`` as text).  Returns the landed
    lines read back, with ``ingest_date``."""
    lookup = spark.read.options(**CSV_READ).csv(uri)
    write_snapshot(lookup, root, dataset, day, fmt="csv")
    return read_snapshot(spark, root, dataset, day, fmt="csv")


def write_tables(tables: Mapping[str, DataFrame], root: str, layer: str) -> dict[str, str]:
    """Replace one Parquet folder per table under ``root/layer``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{layer}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def read_tables(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def row_counts(spark: SparkSession, paths: Mapping[str, str], layer: str | None = None) -> DataFrame:
    """``([layer,] table_name, rows)`` counted by reading each written table back."""
    out = None
    for name, path in paths.items():
        lead = [F.lit(layer).alias("layer")] if layer else []
        one = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            *lead, F.lit(name).alias("table_name"), "rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def union_periods(frames: Sequence[DataFrame], columns: Sequence[str], tag: str = "source_file") -> DataFrame:
    """UNION ALL of period files whose types and column-name case drift, as text.

    Each frame is matched to ``columns`` ignoring letter case and rendered as text
    on its own (so ``long`` and ``double`` versions never meet in one schema);
    a missing column is NULL.  ``tag`` is carried when present.
    """
    out = None
    for df in frames:
        text = stringify(df)
        by_lower = {c.lower(): c for c in text.columns}
        cols = [
            (F.col(f"`{by_lower[c.lower()]}`") if c.lower() in by_lower else F.lit(None).cast("string")).alias(c)
            for c in [*columns, tag]
        ]
        one = text.select(*cols)
        out = one if out is None else out.unionByName(one)
    return out
