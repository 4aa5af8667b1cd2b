"""Dashboard measures, series, breakdowns and rankings over the star, and the
star's dimensions and enriched fact views.

Measures are defined once as aggregate expressions and evaluated at any grain.
Labels are attached after aggregating wherever the result allows it, so joins
touch one row per group instead of one row per trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.codes import decode
from strata.operators import metrics, star
from strata.plans import taxi

PICKUP, DROPOFF = taxi.PICKUP, taxi.DROPOFF


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def duration_minutes() -> Column:
    """Trip duration in minutes (negative when drop-off precedes pickup)."""
    return F.timestamp_diff("MICROSECOND", F.col(PICKUP), F.col(DROPOFF)) / 60e6


def months_present() -> Column:
    """Number of distinct pickup (year, month) pairs."""
    return F.count_distinct(F.year(PICKUP) * 100 + F.month(PICKUP))


def per(numerator: Column, denominator: Column) -> Column:
    """Ratio that is NULL when the denominator is zero or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator.cast("double"), F.lit(0.0)))


def measures() -> dict[str, Column]:
    """The dashboard's measures, each an aggregate expression over fact rows."""
    return {
        "receita_total": F.sum(_d("vl_total")),
        "corridas": F.count(F.lit(1)),
        "passageiros": F.sum(F.col("qt_passageiros").cast("bigint")),
        "duracao_media_min": F.avg(duration_minutes()),
        "receita_por_corrida": per(F.sum(_d("vl_total")), F.count(F.lit(1))),
        "gorjeta_total": F.sum(_d("vl_gorjeta")),
        "gorjeta_media": F.avg(_d("vl_gorjeta")),
        "corridas_por_mes": per(F.count(F.lit(1)), months_present()),
        "passageiros_por_mes": per(F.sum(F.col("qt_passageiros").cast("bigint")), months_present()),
        "passageiros_por_corrida": F.avg(_d("qt_passageiros")),
        "receita_por_passageiro": per(F.sum(_d("vl_total")), F.sum(F.col("qt_passageiros").cast("bigint"))),
        "distancia_total": F.sum(_d("vl_distancia_mi")),
        "distancia_por_mes": per(F.sum(_d("vl_distancia_mi")), months_present()),
        "distancia_por_corrida": F.avg(_d("vl_distancia_mi")),
        "distancia_por_passageiro": per(F.sum(_d("vl_distancia_mi")), F.sum(F.col("qt_passageiros").cast("bigint"))),
    }


# Dashboard pages: the measures each one shows.
PAGES = {
    "management": ["receita_total", "corridas", "passageiros", "duracao_media_min"],
    "finance": ["receita_total", "receita_por_corrida", "gorjeta_total", "gorjeta_media"],
    "trips": ["corridas", "corridas_por_mes", "duracao_media_min", "receita_por_corrida"],
    "passengers": ["passageiros", "passageiros_por_mes", "passageiros_por_corrida", "receita_por_passageiro"],
    "distance": ["distancia_total", "distancia_por_mes", "distancia_por_corrida", "distancia_por_passageiro"],
}


def page(fact: DataFrame, name: str, by=()) -> DataFrame:
    """The measures of one dashboard page, overall or per group ``by``.

    Overall, an empty fact gives zero counts and NULL ratios.
    """
    every = measures()
    cols = {m: every[m] for m in PAGES[name]}
    out = metrics.measure(fact, cols, by)
    fixes = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("corridas", "passageiros") if c in cols}
    return out.withColumns(fixes) if fixes else out


def kpi_management(spark: SparkSession, root: str) -> DataFrame:
    """Management page: revenue, trips, passengers and mean trip duration."""
    return page(taxi.load_fact(spark, root), "management")


def kpi_finance(spark: SparkSession, root: str) -> DataFrame:
    """Finance page: revenue, revenue per trip, total tips and mean tip."""
    return page(taxi.load_fact(spark, root), "finance")


def kpi_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips page: trips, trips per month, mean duration and revenue per trip."""
    return page(taxi.load_fact(spark, root), "trips")


def kpi_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passengers page: total, per month, per trip, and revenue per passenger."""
    return page(taxi.load_fact(spark, root), "passengers")


def kpi_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance page: miles in total, per month, per trip and per passenger."""
    return page(taxi.load_fact(spark, root), "distance")


def trip_series(fact: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Trips and revenue per derived time key."""
    return fact.groupBy(*[e.alias(k) for k, e in keys.items()]).agg(
        F.count(F.lit(1)).cast("bigint").alias("corridas"), F.sum(_d("vl_total")).alias("receita")
    )


def monthly_trip_series(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup (year, month)."""
    return trip_series(taxi.load_fact(spark, root), {"ano": F.year(PICKUP), "mes": F.month(PICKUP)})


def hourly_trip_series(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per hour of day of pickup, all months together."""
    return trip_series(taxi.load_fact(spark, root), {"hora": F.hour(PICKUP)})


# Breakdown dimensions: name -> fact code column.
BREAKDOWN_DIMS = {
    "vendor": "cd_empresa",
    "payment": "cd_pagamento",
    "rate": "cd_tarifa",
    "zone": "cd_zona_embarque",
}


def breakdown_table(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue, tips, trips, passengers and distance per code of each dimension."""
    measures = {
        "receita": F.sum(_d("vl_total")),
        "gorjetas": F.sum(_d("vl_gorjeta")),
        "corridas": F.count(F.lit(1)).cast("bigint"),
        "passageiros": F.sum(F.col("qt_passageiros").cast("bigint")),
        "distancia": F.sum(_d("vl_distancia_mi")),
    }
    grouped = metrics.breakdowns(fact, BREAKDOWN_DIMS, measures)
    with_zone = star.attach(grouped, taxi.zone_labels(zones), "code", "cd_zona", {"ds_zona": "_zone"})
    dim = F.col("dimension")
    label = (
        F.when(dim == "vendor", decode("code", taxi.VENDOR_LABELS, taxi.BLANK))
        .when(dim == "payment", decode("code", taxi.PAYMENT_LABELS, taxi.BLANK))
        .when(dim == "rate", decode("code", taxi.RATE_LABELS, taxi.BLANK))
        .otherwise(F.col("_zone"))
    )
    return with_zone.select("dimension", "code", label.alias("label"), *measures.keys())


def dimension_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Breakdowns by vendor, payment type, rate and pickup zone in one result."""
    return breakdown_table(taxi.load_fact(spark, root), taxi.load_zones(spark, root))


def payment_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each payment type's revenue and share of the total revenue."""
    shares = metrics.share_of_total(taxi.load_fact(spark, root), ["cd_pagamento"], "vl_total", "receita")
    return shares.select(
        "cd_pagamento", decode("cd_pagamento", taxi.PAYMENT_LABELS, taxi.BLANK).alias("ds_pagamento"), "receita", "share"
    )


def top_zones_by_revenue(fact: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with most revenue (ties: smaller id, NULL last)."""
    per_zone = fact.groupBy("cd_zona_embarque").agg(
        F.sum(_d("vl_total")).alias("receita"), F.count(F.lit(1)).cast("bigint").alias("corridas")
    )
    order = [F.col("receita").desc_nulls_last(), F.col("cd_zona_embarque").asc_nulls_last()]
    ranked = metrics.top_k(per_zone, order, k)
    named = star.attach(ranked, taxi.zone_labels(zones), "cd_zona_embarque", "cd_zona", {"ds_zona": "ds_zona"})
    return named.select("rank", "cd_zona_embarque", "ds_zona", "receita", "corridas")


def top_pickup_zones_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The leading pickup zones by revenue."""
    return top_zones_by_revenue(taxi.load_fact(spark, root), taxi.load_zones(spark, root), k)


def longest_trips(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest trips by distance within each vendor (NULL distances never chosen)."""
    candidates = fact.where(F.col("vl_distancia_mi").isNotNull()).select(
        "cd_empresa", "vl_distancia_mi", PICKUP, "cd_zona_embarque", "cd_zona_desembarque", "vl_total"
    )
    ranked = metrics.top_k_per_group(candidates, ["cd_empresa"], [F.col("vl_distancia_mi").desc()], k)
    return ranked.select("cd_empresa", "rank", "vl_distancia_mi", PICKUP, "cd_zona_embarque", "cd_zona_desembarque", "vl_total")


def longest_trips_per_vendor(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The longest trips by distance within each vendor segment."""
    return longest_trips(taxi.load_fact(spark, root), k)


def hotspots(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup zone, hour) pairs."""
    per_pair = fact.groupBy("cd_zona_embarque", F.hour(PICKUP).alias("hora")).agg(
        F.count(F.lit(1)).cast("bigint").alias("corridas"), F.sum(_d("vl_total")).alias("receita")
    )
    order = [F.col("corridas").desc(), F.col("cd_zona_embarque").asc_nulls_last(), F.col("hora").asc_nulls_last()]
    return metrics.top_k(per_pair, order, k).select("rank", "cd_zona_embarque", "hora", "corridas", "receita")


def pickup_hotspots(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Busiest pickup zone and hour-of-day pairs."""
    return hotspots(taxi.load_fact(spark, root), k)


def flow_matrix(fact: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and mean duration per (pickup, drop-off) zone pair."""
    return fact.groupBy("cd_zona_embarque", "cd_zona_desembarque").agg(
        F.count(F.lit(1)).cast("bigint").alias("corridas"),
        F.sum(_d("vl_total")).alias("receita"),
        F.avg(_d("vl_distancia_mi")).alias("distancia_media"),
        F.avg(duration_minutes()).alias("duracao_media_min"),
    )


def zone_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips between each pickup and drop-off zone."""
    return flow_matrix(taxi.load_fact(spark, root))


def borough_months(fact: DataFrame, zones: DataFrame, cal: DataFrame) -> DataFrame:
    """Trips and revenue per pickup borough and calendar month.

    The fact is first reduced to one row per (pickup zone, pickup date); borough
    and calendar attributes are then attached to those few rows only.
    """
    per_day = fact.groupBy("cd_zona_embarque", F.to_date(PICKUP).alias("dt_calendario")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_d("vl_total")).alias("_r")
    )
    named = star.attach(per_day, taxi.zone_labels(zones), "cd_zona_embarque", "cd_zona", {"ds_distrito": "ds_distrito_embarque"})
    dated = star.attach(named, cal, "dt_calendario", "dt_calendario", {"ano": "ano", "mes": "mes"})
    return dated.groupBy("ds_distrito_embarque", "ano", "mes").agg(
        F.sum("_n").cast("bigint").alias("corridas"), F.sum("_r").alias("receita")
    )


def borough_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup borough and month (fact, zone and calendar)."""
    trusted = taxi.load_trusted(spark, root)
    fact = taxi.fact_from_trusted(trusted)
    cal = taxi.calendar(taxi.business_trips(trusted))
    return borough_months(fact, taxi.load_zones(spark, root), cal)


# ---------------------------------------------------------------------------
# Dimensions and enriched fact views


def dim_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Observed vendor codes with labels and gap-free surrogate keys."""
    return taxi.coded_dimension(taxi.load_business(spark, root), "dim_empresa")


def dim_rate(spark: SparkSession, root: str) -> DataFrame:
    """Observed rate codes with labels and gap-free surrogate keys."""
    return taxi.coded_dimension(taxi.load_business(spark, root), "dim_tarifa")


def dim_payment(spark: SparkSession, root: str) -> DataFrame:
    """Observed payment codes with labels and gap-free surrogate keys."""
    return taxi.coded_dimension(taxi.load_business(spark, root), "dim_pagamento")


def dim_store_forward(spark: SparkSession, root: str) -> DataFrame:
    """Observed store-and-forward flags with labels and gap-free surrogate keys."""
    return taxi.coded_dimension(taxi.load_business(spark, root), "dim_transmissao")


def dim_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zone dimension: one row per zone id, newest lookup line winning."""
    return taxi.zone_dimension(taxi.load_zones(spark, root))


def calendar_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Start of the earliest pickup year to end of the latest drop-off year."""
    return star.calendar_bounds(taxi.load_business(spark, root), PICKUP, DROPOFF)


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension: one row per day between the calendar bounds."""
    return taxi.calendar(taxi.load_business(spark, root))


def labelled(fact: DataFrame, business: DataFrame) -> DataFrame:
    """Fact rows with the labels of the four coded dimensions attached."""
    tables, _bounds = taxi.coded_dimensions(business, materialize=True)
    # The four dimensions share one materialised frame: measure it once.
    total = sum(tables[t].count() for t, _sk, _c, _l in taxi.CODED_DIMENSIONS)
    dims = [(tables[table], code, code, {label: label}) for table, _sk, code, label in taxi.CODED_DIMENSIONS]
    return star.star_join(fact, dims, checked=total <= star.BROADCAST_MAX_ROWS)


def labelled_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with vendor, rate, payment and store-and-forward labels."""
    trusted = taxi.load_trusted(spark, root)
    return labelled(taxi.fact_from_trusted(trusted), taxi.business_trips(trusted))


def fact_with_zones(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with pickup and drop-off zone names, boroughs and service zones."""
    fact = taxi.load_fact(spark, root)
    zones = taxi.zone_labels(taxi.load_zones(spark, root))
    roles = {"cd_zona_embarque": "embarque", "cd_zona_desembarque": "desembarque"}
    out = star.role_join(fact, zones, "cd_zona", roles, taxi.ZONE_ATTRS)
    ordered = [f"{a}_{s}" for s in roles.values() for a in taxi.ZONE_ATTRS]
    return out.select(*taxi.FACT_COLUMNS, *ordered)


def fact_with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with the calendar attributes of the pickup date."""
    trusted = taxi.load_trusted(spark, root)
    cal = taxi.calendar(taxi.business_trips(trusted))
    return star.calendar_join(taxi.fact_from_trusted(trusted), cal, PICKUP)


def slice_by_borough(fact: DataFrame, zones: DataFrame, borough: str) -> DataFrame:
    """Fact rows whose pickup zone lies in ``borough`` (exact text)."""
    return star.slice_fact(fact, taxi.zone_labels(zones), "cd_zona_embarque", "cd_zona", F.col("ds_distrito") == F.lit(borough))


def slice_fact_by_borough(spark: SparkSession, root: str, borough: str | None = None) -> DataFrame:
    """Fact rows picked up in one borough; by default the borough with most zones."""
    zones = taxi.load_zones(spark, root)
    if borough is None:
        labels = taxi.zone_labels(zones).where(F.col("ds_distrito").isNotNull())
        top = labels.groupBy("ds_distrito").count().orderBy(F.col("count").desc(), "ds_distrito").first()
        borough = top[0] if top else ""
    return slice_by_borough(taxi.load_fact(spark, root), zones, borough)


# Measures that stay meaningful inside one month (per-month ratios are the totals there).
MONTHLY_MEASURES = [
    "receita_total", "corridas", "passageiros", "duracao_media_min", "receita_por_corrida", "gorjeta_total",
    "gorjeta_media", "passageiros_por_corrida", "receita_por_passageiro", "distancia_total", "distancia_por_corrida",
    "distancia_por_passageiro",
]


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Every dashboard measure per pickup (year, month): the pages' figures for a month filter."""
    every = measures()
    out = metrics.measure(
        fact, {m: every[m] for m in MONTHLY_MEASURES}, [F.year(PICKUP).alias("ano"), F.month(PICKUP).alias("mes")]
    )
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("corridas", "passageiros")})


def kpi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard measures for each month of cleaned trips."""
    return monthly_kpis(taxi.load_fact(spark, root))


def borough_flows(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance between pickup and drop-off boroughs.

    Trips are first reduced to one row per (pickup zone, drop-off zone) pair with
    sums and counts; boroughs are attached to those pairs and the pairs rolled up,
    so the means are exact and the join touches one row per pair.
    """
    pairs = fact.groupBy("cd_zona_embarque", "cd_zona_desembarque").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(_d("vl_total")).alias("_r"),
        F.sum(_d("vl_distancia_mi")).alias("_d"),
        F.count("vl_distancia_mi").alias("_dn"),
    )
    roles = {"cd_zona_embarque": "embarque", "cd_zona_desembarque": "desembarque"}
    named = star.role_join(pairs, taxi.zone_labels(zones), "cd_zona", roles, ["ds_distrito"])
    return named.groupBy("ds_distrito_embarque", "ds_distrito_desembarque").agg(
        F.sum("_n").cast("bigint").alias("corridas"),
        F.sum("_r").alias("receita"),
        F.try_divide(F.sum("_d"), F.sum("_dn").cast("double")).alias("distancia_media"),
    )


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Trips between pickup and drop-off boroughs (NULL for zones missing from the lookup)."""
    return borough_flows(taxi.load_fact(spark, root), taxi.load_zones(spark, root))


def weekday_hour_counts(fact: DataFrame) -> DataFrame:
    """Trips and revenue per (ISO weekday 1=Monday..7=Sunday, hour) of pickup."""
    weekday = ((F.dayofweek(PICKUP) + 5) % 7 + 1).alias("dia_semana")
    return fact.groupBy(weekday, F.hour(PICKUP).alias("hora")).agg(
        F.count(F.lit(1)).cast("bigint").alias("corridas"), F.sum(_d("vl_total")).alias("receita")
    )


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's time heatmap: trips and revenue by weekday and hour of pickup."""
    return weekday_hour_counts(taxi.load_fact(spark, root))


def vendor_months(fact: DataFrame) -> DataFrame:
    """Trips and revenue per vendor and pickup month, with the vendor label."""
    grouped = fact.groupBy("cd_empresa", F.year(PICKUP).alias("ano"), F.month(PICKUP).alias("mes")).agg(
        F.count(F.lit(1)).cast("bigint").alias("corridas"), F.sum(_d("vl_total")).alias("receita")
    )
    return grouped.select(
        "cd_empresa", decode("cd_empresa", taxi.VENDOR_LABELS, taxi.BLANK).alias("ds_empresa"), "ano", "mes",
        "corridas", "receita",
    )


def vendor_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trips and revenue of each vendor, for the finance page's vendor chart."""
    return vendor_months(taxi.load_fact(spark, root))
