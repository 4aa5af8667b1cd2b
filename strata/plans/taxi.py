"""The taxi-trip preset: schemas, code maps, business names and cleaning rules,
and the lazy plans from landed trips to trusted trips, the fact and the star.

The generic operators know nothing about taxis; this module supplies the
schema, code maps, business names and rules.  Nothing here reads the clock: the
ingest day is a parameter, and when it is omitted the newest day present in the
data is used.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import decode
from strata.operators.conform import conform, rename_columns
from strata.operators.quality import Rule, apply_rules
from strata.operators.star import calendar_bounds, dim_calendar, dimension, lookup_dimension, number_rows
from strata.session import read_table, reliable_checkpoint, stored

# Trusted trip columns in stored order with their target kinds.
TRIP_SPEC: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("passenger_count", "int"),
    ("total_amount", "float"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("trip_distance", "float"),
    ("RatecodeID", "int"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "int"),
    ("fare_amount", "float"),
    ("extra", "float"),
    ("mta_tax", "float"),
    ("tip_amount", "float"),
    ("tolls_amount", "float"),
    ("improvement_surcharge", "float"),
    ("congestion_surcharge", "float"),
    ("airport_fee", "float"),
]

# Column order of the monthly trip files as published (used when landing as text).
SOURCE_ORDER = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "congestion_surcharge", "airport_fee",
]

# Vendor codes and their labels.
VENDOR_LABELS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}
# Rate codes and their labels.
RATE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/unknown",
}
# Store-and-forward flags and their labels (matched case-sensitively).
STORE_FORWARD_LABELS = {
    "Y": "Store and forward trip",
    "N": "Not a store and forward trip",
}
# Payment types and their labels.
PAYMENT_LABELS = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
# Label of every other code, NULL included.
BLANK = "Blank"

# Derived label columns of the trusted trips: (label column, code column, code map).
LABELS = [
    ("VendorDesc", "VendorID", VENDOR_LABELS),
    ("RatecodeDesc", "RatecodeID", RATE_LABELS),
    ("store_and_fwd_desc", "store_and_fwd_flag", STORE_FORWARD_LABELS),
    ("payment_desc", "payment_type", PAYMENT_LABELS),
]

# Trusted name -> business name of the fact columns, in fact order.
FACT_NAMES = {
    "VendorID": "cd_empresa",
    "passenger_count": "qt_passageiros",
    "total_amount": "vl_total",
    "tpep_pickup_datetime": "ts_inicio_corrida",
    "tpep_dropoff_datetime": "ts_fim_corrida",
    "trip_distance": "vl_distancia_mi",
    "RatecodeID": "cd_tarifa",
    "store_and_fwd_flag": "fl_transmissao",
    "PULocationID": "cd_zona_embarque",
    "DOLocationID": "cd_zona_desembarque",
    "payment_type": "cd_pagamento",
    "fare_amount": "vl_tarifa_base",
    "extra": "vl_extra",
    "mta_tax": "vl_mta_tax",
    "tip_amount": "vl_gorjeta",
    "tolls_amount": "vl_pedagio",
    "improvement_surcharge": "vl_sobretaxa_melhoria",
    "congestion_surcharge": "vl_sobretaxa_congestionamento",
    "airport_fee": "vl_taxa_aeroporto",
}
# Trusted name -> business name of the label columns.
LABEL_NAMES = {
    "VendorDesc": "ds_empresa",
    "RatecodeDesc": "ds_tarifa",
    "store_and_fwd_desc": "ds_transmissao",
    "payment_desc": "ds_pagamento",
}
FACT_COLUMNS = list(FACT_NAMES.values())

# Coded dimensions: table name, surrogate key, code column, label column.
CODED_DIMENSIONS = [
    ("dim_empresa", "sk_empresa", "cd_empresa", "ds_empresa"),
    ("dim_tarifa", "sk_tarifa", "cd_tarifa", "ds_tarifa"),
    ("dim_pagamento", "sk_pagamento", "cd_pagamento", "ds_pagamento"),
    ("dim_transmissao", "sk_transmissao", "fl_transmissao", "ds_transmissao"),
]
# Zone lookup: column -> business name in the zone dimension.
ZONE_NAMES = {"LocationID": "cd_zona", "Zone": "ds_zona", "Borough": "ds_distrito", "service_zone": "ds_zona_servico"}
ZONE_ATTRS = ["ds_zona", "ds_distrito", "ds_zona_servico"]

# The cleaning window on pickup time: both ends included, so the upper end is the
# first instant of 31 May.
WINDOW_START = "2023-01-01 00:00:00"
WINDOW_END = "2023-05-31 00:00:00"

PICKUP = "ts_inicio_corrida"
DROPOFF = "ts_fim_corrida"


def _rule(name: str, expr: Column) -> Rule:
    return (name, expr)


def _ts(text: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{text}'")


def pickup_in_window() -> Column:
    return (F.col(PICKUP) >= _ts(WINDOW_START)) & (F.col(PICKUP) <= _ts(WINDOW_END))


def rules() -> dict[str, Column]:
    """Named cleaning rules over business names."""
    return {
        "fare_nonnegative": F.col("vl_total") >= 0,
        "passengers_nonnegative": F.col("qt_passageiros") >= 0,
        "distance_nonnegative": F.col("vl_distancia_mi") >= 0,
        "pickup_in_window": pickup_in_window(),
        "fare_positive": F.col("vl_total") > 0,
        "passengers_positive": F.col("qt_passageiros") > 0,
        "pickup_before_dropoff": F.col(PICKUP) < F.col(DROPOFF),
    }


def sanity_rules() -> list[Rule]:
    """The rule set of the refined fact and of the analysis."""
    named = rules()
    return [_rule(n, named[n]) for n in ("fare_nonnegative", "passengers_nonnegative", "distance_nonnegative", "pickup_in_window")]


def strict_rules(inclusive_end: bool = False) -> list[Rule]:
    """The stricter rule set: positive fare and passengers, pickup before drop-off
    (or at it, with ``inclusive_end``)."""
    named = rules()
    order = (F.col(PICKUP) <= F.col(DROPOFF)) if inclusive_end else named["pickup_before_dropoff"]
    return [
        _rule("fare_positive", named["fare_positive"]),
        _rule("passengers_positive", named["passengers_positive"]),
        _rule("distance_nonnegative", named["distance_nonnegative"]),
        _rule("pickup_in_window", named["pickup_in_window"]),
        _rule("pickup_before_dropoff", order),
    ]


def all_rules() -> list[Rule]:
    """Every named rule, for violation counts."""
    return [_rule(n, e) for n, e in rules().items()]


# ---------------------------------------------------------------------------
# Landed trips -> trusted trips


def newest_day(df: DataFrame, col: str = "ingest_date") -> _dt.date | None:
    """The newest landing day present (one scalar read of one column)."""
    return df.agg(F.max(col)).first()[0]


def landing_day(df: DataFrame, day: _dt.date | str | None = None, col: str = "ingest_date") -> DataFrame:
    """Rows of exactly one landing day: ``day`` or, when omitted, the newest one.

    The day is a literal, so the filter reaches the scan (partition or row-group
    pruning).  A day without rows is an error.
    """
    if day is None:
        day = newest_day(df, col)
        if day is None:
            raise ValueError("no landing day present")
        return df.where(F.col(col) == F.lit(day))
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    rows = df.where(F.col(col) == F.lit(day))
    if rows.limit(1).count() == 0:
        raise ValueError(f"no rows landed on {day}")
    return rows


def previous_days(df: DataFrame, n: int, col: str = "ingest_date") -> list[_dt.date]:
    """The ``n`` newest distinct landing days, newest first."""
    days = df.select(col).distinct().orderBy(F.col(col).desc()).limit(n).collect()
    return [r[0] for r in days]


def trusted_trips(day_rows: DataFrame, text: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Conform one landing day of trips to the 19 typed columns and add four labels.

    ``text`` selects the parser for files landed as text, where ``'nan'``,
    ``'None'`` and ``'NaT'`` stand for missing values and the flag ``'None'`` is
    NULL.  Columns outside the schema (source file, ingest date) are dropped, but for ``keep``.
    """
    spec = [(n, "text_or_null" if (text and n == "store_and_fwd_flag") else k) for n, k in TRIP_SPEC]
    typed = conform(day_rows, spec, keep=keep)
    return typed.select(
        "*", *[decode(code, mapping, BLANK).alias(label) for label, code, mapping in LABELS]
    )


def business_trips(trusted: DataFrame) -> DataFrame:
    """Trusted trips under their business names: the 19 fact columns, then the 4 labels."""
    return rename_columns(trusted, {**FACT_NAMES, **LABEL_NAMES})


def fact_from_trusted(trusted: DataFrame, rule_set: list[Rule] | None = None) -> DataFrame:
    """The refined fact: cleaned trips under business names, natural codes, no labels."""
    renamed = rename_columns(trusted, FACT_NAMES)
    return apply_rules(renamed, sanity_rules() if rule_set is None else rule_set)


def trusted_zones(landed: DataFrame) -> DataFrame:
    """Typed zone lookup: integer id (padding allowed, anything else NULL), exact text,
    and the landing day so later steps can prefer the newest line."""
    return conform(
        landed,
        [("LocationID", "whole"), ("Borough", "string"), ("Zone", "string"), ("service_zone", "string")],
        null_tokens=(),
        keep=["ingest_date"],
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """``dim_zona``: one row per zone id, the newest line winning, numbered by id."""
    renamed = zones.select(*[F.col(src).alias(dst) for src, dst in ZONE_NAMES.items()], "ingest_date")
    return lookup_dimension(renamed, "cd_zona", ZONE_ATTRS, "sk_zona", prefer=["ingest_date"])


def zone_labels(zones: DataFrame) -> DataFrame:
    """Zone id with the attributes of its newest line, without surrogate keys (for joins)."""
    renamed = zones.select(*[F.col(src).alias(dst) for src, dst in ZONE_NAMES.items()], "ingest_date")
    best = F.max(F.struct("ingest_date", *ZONE_ATTRS)).alias("_b")
    return renamed.groupBy("cd_zona").agg(best).select("cd_zona", *[F.col(f"_b.{a}").alias(a) for a in ZONE_ATTRS])


def coded_dimension(business: DataFrame, which: str) -> DataFrame:
    """One of the four coded dimensions, from unfiltered trusted trips."""
    for table, sk, code, label in CODED_DIMENSIONS:
        if table == which:
            return dimension(business, code, [label], sk)
    raise KeyError(which)


def coded_dimensions(business: DataFrame, materialize: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """All four coded dimensions and the calendar bounds from one pass over the trips.

    Trips are grouped once by all codes, with their pickup and drop-off extent, and that
    small table is written.  Grouping sets over it give every dimension's distinct
    (code, label) pairs and the overall extent; they are
    numbered once for all dimensions (and, with ``materialize``, written once to
    the checkpoint folder).  Returns the dimensions by table name and a one-row
    ``(dt_inicio, dt_fim)`` frame.
    """
    pairs = [[code, label] for _t, _sk, code, label in CODED_DIMENSIONS]
    cols = [c for pair in pairs for c in pair]
    codes = stored(business.groupBy(*cols).agg(F.min(PICKUP).alias(PICKUP), F.max(DROPOFF).alias(DROPOFF)), "trip-codes")
    agg = codes.groupingSets([*pairs, []], *cols).agg(
        F.grouping_id(*cols).alias("_gid"), F.min(PICKUP).alias("_lo"), F.max(DROPOFF).alias("_hi")
    )
    n = len(cols)
    which = None
    for i, (table, _sk, code, label) in enumerate(CODED_DIMENSIONS):
        grouped = {cols.index(code), cols.index(label)}
        gid = sum(1 << (n - 1 - j) for j in range(n) if j not in grouped)
        cond = F.col("_gid") == gid
        which = F.when(cond, F.lit(table)) if which is None else which.when(cond, F.lit(table))
    tagged = agg.withColumn("_dim", which)
    stacked = tagged.where(F.col("_dim").isNotNull()).select(
        "_dim",
        F.coalesce(*[F.col(c) for _t, _sk, c, _l in CODED_DIMENSIONS if c != "fl_transmissao"]).alias("_int_code"),
        F.col("fl_transmissao").alias("_text_code"),
        F.coalesce(*[F.col(lbl) for _t, _sk, _c, lbl in CODED_DIMENSIONS]).alias("_label"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("_int_code", "_text_code", "_label")]
    numbered = number_rows(stacked, order, "_sk", within=["_dim"])
    if materialize:
        numbered = reliable_checkpoint(numbered)
    dims = {}
    for table, sk, code, label in CODED_DIMENSIONS:
        source = "_text_code" if code == "fl_transmissao" else "_int_code"
        dims[table] = numbered.where(F.col("_dim") == table).select(
            F.col("_sk").alias(sk), F.col(source).alias(code), F.col("_label").alias(label)
        )
    overall = tagged.where(F.col("_dim").isNull()).select(
        F.make_date(F.year("_lo"), F.lit(1), F.lit(1)).alias("dt_inicio"),
        F.make_date(F.year("_hi"), F.lit(12), F.lit(31)).alias("dt_fim"),
    )
    return dims, overall


def calendar(business: DataFrame) -> DataFrame:
    """``dim_calendario`` spanning the years of all trusted pickups and drop-offs."""
    return dim_calendar(calendar_bounds(business, PICKUP, DROPOFF))


# ---------------------------------------------------------------------------
# Reading the landed tables of a lake folder


def load_trusted(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Trusted trips of one landing day of ``trip_records`` under ``root``."""
    return trusted_trips(landing_day(read_table(spark, root, "trip_records"), day))


def load_business(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Unfiltered trusted trips under business names."""
    return business_trips(load_trusted(spark, root, day))


def load_fact(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The cleaned fact of one landing day, computed lazily from ``trip_records``."""
    return fact_from_trusted(load_trusted(spark, root, day))


def load_zones(spark: SparkSession, root: str) -> DataFrame:
    """Typed zone lookup lines of every landing day of ``taxi_zones``."""
    return trusted_zones(read_table(spark, root, "taxi_zones"))
