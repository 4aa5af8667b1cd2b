import datetime as dt
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from strata.operators import metrics, quality, snapshots
from strata.plans import analysis, dashboard, taxi

FACT_SCHEMA = "qt_passageiros int, vl_total float, ts_inicio_corrida timestamp_ntz, ts_fim_corrida timestamp_ntz, vl_distancia_mi float"


def _trip(p, fare, start, dist=1.0, end=None):
    return (p, fare, start, end or start + dt.timedelta(minutes=10), dist)


def test_window_edges_and_strict_rules(spark):
    rows = [
        _trip(1, 10.0, dt.datetime(2023, 5, 31, 0, 0, 0)),
        _trip(1, 10.0, dt.datetime(2023, 5, 31, 0, 0, 1)),
        _trip(0, 0.0, dt.datetime(2023, 2, 1)),
        _trip(None, 5.0, dt.datetime(2023, 2, 1)),
        _trip(1, 5.0, dt.datetime(2023, 2, 1), end=dt.datetime(2023, 1, 31)),
    ]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    kept = quality.apply_rules(df, taxi.sanity_rules()).collect()
    assert len(kept) == 3 and all(r.qt_passageiros is not None for r in kept)
    strict = quality.apply_rules(df, taxi.strict_rules()).collect()
    assert len(strict) == 1 and strict[0].ts_inicio_corrida == dt.datetime(2023, 5, 31)


def test_cleaning_audit_of_empty_input(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    row = quality.cleaning_audit(empty, taxi.sanity_rules()).first()
    assert (row.antes, row.depois, row.removidos, row.perc_removido) == (0, 0, 0, 0.0)


def test_mean_of_means_weighs_months_equally(spark):
    rows = [_trip(1, f, dt.datetime(2023, 1, d)) for f, d in ((10.0, 2), (10.0, 3), (10.0, 4))]
    rows.append(_trip(1, 30.0, dt.datetime(2023, 2, 2)))
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    monthly = analysis.monthly_fare_means(df)
    assert metrics.mean_of_means(monthly, "media_vl_total", "m").first().m == 20.0


def test_revenue_per_passenger_is_null_without_passengers(spark):
    df = spark.createDataFrame([_trip(0, 10.0, dt.datetime(2023, 1, 2))], FACT_SCHEMA)
    row = dashboard.page(df, "passengers").first()
    assert row.passageiros == 0 and row.receita_por_passageiro is None


def test_top_k_per_group_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [(0 if i % 3 else rng.randint(1, 5), rng.random() * 100, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v double, id int").repartition(6)
    got = metrics.top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 4).collect()
    pdf = pd.DataFrame(rows, columns=["g", "v", "id"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    expected = pdf.groupby("g").head(4)
    assert sorted((r.g, r.id) for r in got) == sorted(zip(expected.g, expected.id))


def test_breakdowns_add_up_to_totals(spark):
    rows = [(i % 3 if i % 5 else None, i % 4, float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "a int, b int, v double")
    out = metrics.breakdowns(df, {"A": "a", "B": "b"}, {"s": F.sum("v"), "n": F.count(F.lit(1))}).collect()
    for dim in ("A", "B"):
        part = [r for r in out if r.dimension == dim]
        assert sum(r.n for r in part) == 50 and sum(r.s for r in part) == sum(r[2] for r in rows)
    assert any(r.dimension == "A" and r.code is None for r in out)


def test_share_of_total_sums_to_one(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 30.0), (None, 60.0)], "k int, v double")
    out = metrics.share_of_total(df, ["k"], "v", "r").collect()
    assert abs(sum(r.share for r in out) - 1.0) < 1e-12


def test_snapshot_changes_is_a_multiset_difference(spark):
    rng = random.Random(5)
    old = [(f"f{rng.randint(1, 3)}", rng.randint(1, 6), None if rng.random() < 0.2 else rng.random() < 0.5) for _ in range(300)]
    new = old[50:] + [(f"f{rng.randint(1, 3)}", rng.randint(1, 6), True) for _ in range(80)] + old[:10]
    d0, d1 = dt.date(2023, 6, 1), dt.date(2023, 6, 2)
    df = spark.createDataFrame([(*r, d0) for r in old] + [(*r, d1) for r in new], "source_file string, a int, b boolean, ingest_date date")
    got = {r.source_file: r for r in snapshots.snapshot_changes(df, "ingest_date", d0, d1, "source_file").collect()}
    co, cn = Counter(old), Counter(new)
    for f in {r[0] for r in old + new}:
        added = sum(max(cn[k] - co[k], 0) for k in set(cn) | set(co) if k[0] == f)
        removed = sum(max(co[k] - cn[k], 0) for k in set(cn) | set(co) if k[0] == f)
        assert (got[f].added, got[f].removed) == (added, removed)
        assert got[f].rows_new - got[f].rows_old == added - removed


def test_line_history_flags_changes(spark):
    d = [dt.date(2023, 1, i) for i in (1, 2, 3)]
    rows = [
        (1, "A", "z", "s", d[0]), (1, "A", "z", "s", d[1]), (1, "A", "z", "s", d[1]), (1, "A", "z2", "s", d[2]),
        (None, "B", "y", "s", d[0]), (None, "B", "y", "s", d[1]),
    ]
    df = spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, service_zone string, ingest_date date")
    out = {(r.LocationID, r.ingest_date): r for r in snapshots.line_history(df, "LocationID", "ingest_date", ["Borough", "Zone", "service_zone"]).collect()}
    assert out[(1, d[0])].changed is False and out[(1, d[1])].changed is False and out[(1, d[2])].changed is True
    assert out[(1, d[1])].lines == 2 and out[(1, d[1])].variants == 1
    assert out[(None, d[1])].changed is False


def test_report_answers_equal_the_question_queries(spark, sf_mid):
    report = analysis.trip_analysis_report(spark, sf_mid).collect()
    q1 = {r.key: r.value for r in report if r.section == "q1" and r.key}
    expected = {f"{r.ano:04d}-{r.mes:02d}": r.media_vl_total for r in analysis.monthly_avg_fare(spark, sf_mid).collect()}
    assert q1.keys() == expected.keys() and all(abs(q1[k] - expected[k]) < 1e-9 for k in q1)
    q2 = {int(r.key): r.value for r in report if r.section == "q2"}
    hours = {r.hora: r.media_qt_passageiros for r in analysis.hourly_avg_passengers_may(spark, sf_mid).collect()}
    assert q2.keys() == hours.keys() and all(abs(q2[h] - hours[h]) < 1e-9 for h in q2)
    described = {(r.key, r.metric): r.value for r in report if r.section == "describe"}
    for r in analysis.describe_trip_columns(spark, sf_mid).collect():
        for metric in ("n", "mean", "stddev", "min", "max"):
            a, b = described[(r.column_name, metric)], getattr(r, metric)
            assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b))
    parts = {(r.key, r.metric): r.value for r in report if r.section == "parts"}
    for r in analysis.time_part_summary(spark, sf_mid).collect():
        assert (parts[(r.part, "n")], parts[(r.part, "min")], parts[(r.part, "max")]) == (r.n, r.min_value, r.max_value)
    audit = {r.metric: r.value for r in report if r.section == "audit"}
    row = analysis.cleaning_audit(spark, sf_mid).first()
    assert (audit["antes"], audit["depois"], audit["perc_removido"]) == (row.antes, row.depois, row.perc_removido)


def test_time_parts_and_month_slice(spark):
    from strata.operators.timeparts import in_month, with_time_parts

    rows = [(dt.datetime(2023, 5, 1, 0, 0),), (dt.datetime(2023, 5, 31, 23, 59, 59),), (dt.datetime(2023, 6, 1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    may = in_month(df, "ts", 2023, 5)
    assert may.count() == 2
    parts = with_time_parts(may, "ts").orderBy("ts").collect()
    assert [(r.ano, r.mes, r.hora) for r in parts] == [(2023, 5, 0), (2023, 5, 23)]
