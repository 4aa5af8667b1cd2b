"""Object listings and CSV export."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.star import number_rows

LISTING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modificationTime", T.TimestampType()),
    ]
)


def list_objects(spark: SparkSession, root: str, threads: int = 8) -> DataFrame:
    """Every file below ``root``, recursively, as ``(path, length, modificationTime)``.

    Uses the Hadoop file system of ``root`` (any scheme Spark can read), so names
    starting with ``_`` or ``.`` are listed too; Spark's file sources skip those.
    Each top-level folder is listed in its own thread; only metadata is listed
    and the contents stay where they are.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(conf)

    def row(status) -> tuple:
        stamp = _dt.datetime.fromtimestamp(status.getModificationTime() / 1000, _dt.timezone.utc).replace(tzinfo=None)
        return (status.getPath().toString(), int(status.getLen()), stamp)

    def walk(path) -> list[tuple]:
        found, it = [], fs.listFiles(path, True)
        while it.hasNext():
            found.append(row(it.next()))
        return found

    rows, folders = [], []
    for status in fs.listStatus(base):
        if status.isDirectory():
            folders.append(status.getPath())
        else:
            rows.append(row(status))
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        for found in pool.map(walk, folders):
            rows.extend(found)
    return spark.createDataFrame(rows, LISTING)


def _cell(c: Column) -> Column:
    text = c.cast("string")
    needs_quotes = text.contains(",") | text.contains('"') | text.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """CSV records of ``df`` as ``(record_no, line)``: 0 is the header, then 1..n in
    ``order_by`` order.  NULL is an empty cell; a cell with a comma, a double quote or
    a line feed is quoted with inner quotes doubled; other cells are unchanged."""
    header = ",".join(df.columns)
    body = df.select(*order_by, F.concat_ws(",", *[_cell(F.col(f"`{c}`")) for c in df.columns]).alias("line"))
    numbered = number_rows(body, list(order_by), "record_no").select(F.col("record_no").cast("bigint"), "line")
    head = df.sparkSession.createDataFrame([(0, header)], "record_no bigint, line string")
    return head.unionByName(numbered)


def export_csv(lines: DataFrame, path: str) -> None:
    """Write numbered CSV records as one UTF-8 file with line feeds between records.

    One file means one writing task: use it for result-sized exports (query
    results are capped before export), not for whole tables.
    """
    ordered = lines.repartition(1).sortWithinPartitions("record_no").select("line")
    ordered.write.mode("overwrite").option("lineSep", "\n").text(path)
