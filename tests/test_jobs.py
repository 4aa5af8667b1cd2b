import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from strata.plans import jobs, taxi
from strata.sources import lake
from strata.streaming.refresh import current_lake, published_days, refresh_on_arrival

TRIP_COLS = (
    "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID long, DOLocationID long, "
    "payment_type long, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double"
)


def _trips(spark, n, month, fare):
    """Made-up trips of one month, all passing the cleaning rules."""
    rows = []
    for i in range(n):
        start = dt.datetime(2023, month, 1 + i % 27, i % 24, 0, 0)
        rows.append((1 + i % 2, start, start + dt.timedelta(minutes=12), 1.0, 2.0, 1.0, "N", 1 + i % 3, 2, 1,
                     fare, 0.0, 0.5, 1.0, 0.0, 1.0, fare + 2.5, 2.5, 0.0))
    return spark.createDataFrame(rows, TRIP_COLS)


def _zones(spark):
    rows = [(str(i), "B", f"Z{i}", "Yellow Zone", dt.date(2023, 5, 1)) for i in range(1, 4)]
    return spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string, ingest_date date")


def _current_fact(spark, lake_root):
    return spark.read.parquet(f"{current_lake(spark, lake_root)}/refined/{jobs.FACT}")


def test_refresh_replaces_from_newest_day_and_resumes(spark):
    root = tempfile.mkdtemp(prefix="strata-refresh-")
    landing, lake_root, ckpt = f"{root}/landing", f"{root}/lake", f"{root}/ckpt"
    d1, d2, d3 = dt.date(2023, 6, 1), dt.date(2023, 6, 2), dt.date(2023, 6, 3)
    lake.write_snapshot(_trips(spark, 30, 1, 10.0), landing, "trips", d1)
    lake.write_snapshot(_trips(spark, 40, 2, 20.0), landing, "trips", d2)
    refresh_on_arrival(spark, landing, lake_root, ckpt, _zones(spark))
    fact = _current_fact(spark, lake_root)
    assert fact.count() == 40 and {r.vl_total for r in fact.select("vl_total").distinct().collect()} == {22.5}
    lake.write_snapshot(_trips(spark, 25, 3, 30.0), landing, "trips", d3)
    refresh_on_arrival(spark, landing, lake_root, ckpt, _zones(spark))
    fact = _current_fact(spark, lake_root)
    assert fact.count() == 25
    refresh_on_arrival(spark, landing, lake_root, ckpt, _zones(spark))
    # A day whose landing has not committed yet (no _SUCCESS marker) is not used.
    unfinished = lake.write_snapshot(_trips(spark, 7, 4, 40.0), landing, "trips", dt.date(2023, 6, 4))
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    refresh_on_arrival(spark, landing, lake_root, ckpt, _zones(spark))
    assert _current_fact(spark, lake_root).count() == 25
    assert published_days(spark, lake_root) == [d2, d3]
    expected = taxi.fact_from_trusted(taxi.trusted_trips(lake.read_snapshot(spark, landing, "trips", d3)))
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0
    # Once it commits, the next run finds it although no new file came.
    open(os.path.join(unfinished, "_SUCCESS"), "w").close()
    refresh_on_arrival(spark, landing, lake_root, ckpt, _zones(spark))
    assert _current_fact(spark, lake_root).count() == 7


@pytest.mark.parametrize("step", ["trusted_zones_job", "refined_star_job"])
def test_readers_keep_the_old_star_until_a_stopped_refresh_is_run_again(spark, monkeypatch, step):
    root = tempfile.mkdtemp(prefix="strata-stopped-")
    run = lambda: refresh_on_arrival(spark, f"{root}/landing", f"{root}/lake", f"{root}/ckpt", _zones(spark))
    lake.write_snapshot(_trips(spark, 12, 1, 10.0), f"{root}/landing", "trips", dt.date(2023, 6, 1))
    run()
    old = _current_fact(spark, f"{root}/lake")
    lake.write_snapshot(_trips(spark, 9, 2, 20.0), f"{root}/landing", "trips", dt.date(2023, 6, 2))
    whole = getattr(jobs, step)

    def stopped(*args):
        whole(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patched:
        patched.setattr(jobs, step, stopped)
        with pytest.raises(StreamingQueryException):
            run()
    assert _current_fact(spark, f"{root}/lake").count() == 12
    run()
    assert _current_fact(spark, f"{root}/lake").count() == 9
    assert old.count() == 12


def test_daily_run_is_repeatable(spark):
    root = tempfile.mkdtemp(prefix="strata-daily-")
    for m in range(1, 6):
        _trips(spark, 10 + m, m, float(m)).write.parquet(f"{root}/src/yellow_tripdata_2023-{m:02d}.parquet")
    zones = _zones(spark).drop("ingest_date")
    zones.coalesce(1).write.options(**lake.CSV_WRITE).csv(f"{root}/src/taxi_zone_lookup.csv")
    template = f"{root}/src/yellow_tripdata_{{year}}-{{month:02d}}.parquet"
    day = dt.date(2023, 6, 2)
    first = sorted(tuple(r) for r in jobs.daily_refresh_run(spark, template, f"{root}/src/taxi_zone_lookup.csv", f"{root}/lake", day).collect())
    fact_1 = spark.read.parquet(f"{root}/lake/refined/{jobs.FACT}").collect()
    second = sorted(tuple(r) for r in jobs.daily_refresh_run(spark, template, f"{root}/src/taxi_zone_lookup.csv", f"{root}/lake", day).collect())
    fact_2 = spark.read.parquet(f"{root}/lake/refined/{jobs.FACT}").collect()
    assert first == second and sorted(map(tuple, fact_1)) == sorted(map(tuple, fact_2))
    layers = {r[0] for r in first}
    assert layers == {"landing", "trusted", "refined"}
    assert ("refined", "ft_corrida_taxi", sum(10 + m for m in range(1, 6))) in first
    landed = [p for p in os.listdir(f"{root}/lake/landing/trips") if p.startswith("year=")]
    assert landed == ["year=2023"]
    report = jobs.register_landing(spark, f"{root}/lake/landing", f"{root}/lake")
    assert {r.table_name for r in report.collect()} == {"trips", "zones"}
    assert spark.table("landing.trips").count() == sum(10 + m for m in range(1, 6))
    assert spark.table("landing.zones").count() == 3
    assert [r.column_name for r in report.where("table_name = 'zones'").orderBy("position").collect()][-3:] == ["year", "month", "day"]
