"""Plan checks: filters reach the scan, rankings pre-limit before shuffling,
dimensions are broadcast, and no Python runs on the trip path."""

from strata.plans import analysis, dashboard


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_filters_reach_the_scan(spark, sf_small):
    plan = _plan(analysis.monthly_avg_fare(spark, sf_small))
    assert "PushedFilters" in plan and "ingest_date" in plan and "tpep_pickup_datetime" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(analysis.hourly_avg_passengers_may(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    text = " ".join(scan)
    assert "passenger_count" in text and "fare_amount" not in text and "tip_amount" not in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_small):
    df = dashboard.longest_trips_per_vendor(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dimensions_are_broadcast(spark, sf_small):
    plan = _plan(dashboard.labelled_fact(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    a = {tuple(r) for r in analysis.monthly_avg_fare(spark, sf_small).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in analysis.monthly_avg_fare(spark, sf_small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {(x, y, round(m, 9)) for x, y, m in a} == {(x, y, round(m, 9)) for x, y, m in b}


def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small):
    def snapshot():
        fact = analysis.fact_trips(spark, sf_small).orderBy("ts_inicio_corrida", "vl_total").limit(50).collect()
        hours = analysis.hourly_avg_passengers_may(spark, sf_small).collect()
        kpis = dashboard.kpi_management(spark, sf_small).collect()
        return fact, hours, kpis

    before = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
