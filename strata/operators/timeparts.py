"""Date parts and calendar-month slices of a timestamp column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Part name -> Spark function extracting it.
PARTS = {"ano": F.year, "mes": F.month, "hora": F.hour}


def with_time_parts(df: DataFrame, ts: str, parts: dict[str, object] | None = None) -> DataFrame:
    """Add year (``ano``), month (``mes``) and hour (``hora``) of ``ts``."""
    chosen = parts or PARTS
    return df.withColumns({name: fn(F.col(ts)) for name, fn in chosen.items()})


def month_range(ts: str, year: int, month: int) -> Column:
    """``ts`` within one calendar month, as a half-open range on the raw timestamp.

    Unlike ``month(ts) = m``, a range on the column itself reaches the Parquet
    scan as pushed filters and skips row groups.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.add_months(start, 1).cast("timestamp_ntz")
    return (F.col(ts) >= start) & (F.col(ts) < end)


def in_month(df: DataFrame, ts: str, year: int, month: int) -> DataFrame:
    """Rows whose ``ts`` falls in the given calendar month."""
    return df.where(month_range(ts, year, month))
