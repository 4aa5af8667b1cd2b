"""Catalog registration: one database per lake layer, one external table per folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def register_layer(
    spark: SparkSession,
    layer: str,
    tables: Mapping[str, str],
    location: str,
    fmt: str = "parquet",
    partitioned: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Register the folders ``tables`` (name -> path) as external tables of database
    ``layer`` and report ``(table_name, position, column_name, data_type)``.

    The database lives at ``location``.  Partitioned folders have their partitions
    discovered, so every partition's rows are visible through the table.
    Positions follow the stored column order, partition columns last.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")
    rows = []
    for name, path in tables.items():
        qualified = f"`{layer}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        options = {"header": "true"} if fmt == "csv" else {}
        spark.catalog.createTable(f"{layer}.{name}", path=path, source=fmt, **options)
        if (partitioned or {}).get(name):
            spark.catalog.recoverPartitions(f"{layer}.{name}")
        for i, field in enumerate(spark.table(qualified).schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString().lower()))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
