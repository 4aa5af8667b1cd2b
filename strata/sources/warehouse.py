"""Relational warehouse over JDBC: truncate-and-reload loads and parallel reads.

Loads keep the warehouse's own table definitions (``truncate``) and reload the
dimensions before the fact; truncation of dimensions cascades to dependants
where the database supports it.  Reads split a numeric column into ranges, one
connection per partition; rows whose split column is NULL go to the first range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_warehouse(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    fact: str,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> DataFrame:
    """Truncate and reload every table, dimensions first (cascading), then ``fact``.

    Returns ``(table_name, rows)`` counted by reading each warehouse table back.
    Not atomic across tables: rerun the whole load after a failure.
    """
    order = [n for n in tables if n != fact] + [fact]
    for name in order:
        df = tables[name]
        if num_partitions:
            df = df.repartition(num_partitions)
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("cascadeTruncate", "true" if name != fact else "false")
            .option("batchsize", str(batch_size))
            .jdbc(url, name, properties=dict(properties))
        )
    spark = next(iter(tables.values())).sparkSession
    counts = None
    for name in order:
        one = read_warehouse(spark, url, name, properties).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        one = one.select(F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def read_warehouse(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    column: str | None = None,
    bounds: Sequence[int] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read ``table``; with ``column`` and ``bounds`` (lower, upper), in ``num_partitions``
    parallel range reads.  The bounds only shape the ranges: no row is filtered out."""
    if column is None or bounds is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    lower, upper = bounds
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=num_partitions, properties=dict(properties),
    )
