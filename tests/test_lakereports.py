"""Reports over the written lake, against plain Python on small made-up trips."""

import datetime as dt
import random
from collections import Counter, defaultdict

from strata.plans import lakereports as reports
from strata.plans import taxi

START = dt.datetime(2023, 1, 31, 22)


def test_trips_in_progress_match_every_minute(spark):
    draw = random.Random(4)
    trips = []
    for _ in range(300):
        start = START + dt.timedelta(minutes=draw.randrange(300))
        trips.append((draw.choice([1, 2, None]), start, start + dt.timedelta(minutes=draw.choice([-5, 0, 1, 20, 60, 130]))))
    trips += [(1, START, None), (2, dt.datetime(2023, 5, 30, 23, 30), dt.datetime(2023, 6, 2)), trips[0]]
    minutes, touched = Counter(), defaultdict(set)
    for i, (company, start, end) in enumerate(trips):
        while end and start < min(end, dt.datetime(2023, 5, 31)):
            minutes[company, start] += 1
            touched[company, start.replace(minute=0)].add(i)
            start += dt.timedelta(minutes=1)
    by_hour = defaultdict(list)
    for (company, minute), n in minutes.items():
        by_hour[company, minute.replace(minute=0)].append(n)
    fact = spark.createDataFrame(trips, "cd_empresa int, ts_inicio_corrida timestamp_ntz, ts_fim_corrida timestamp_ntz")
    found = {tuple(r[:2]): tuple(r[2:]) for r in reports.trips_in_progress(fact).collect()}
    assert found == {k: (len(touched[k]), max(v), float(sum(v))) for k, v in by_hour.items()}


def test_outliers_lie_beyond_the_fences(spark):
    amounts = [10, 10, 12, 12, 15, 19.5, 19.51, 4.5]  # quartiles 10 and 15, so 2.5 and 22.5 are the fences
    rows = [(1, float(a)) for a in [*amounts, 22.5, 22.51, 2.49]] + [(None, 500.0), (None, None)]
    marked = reports.mark_fare_outliers(spark.createDataFrame(rows, "cd_tarifa int, vl_total float")).collect()
    ordered = sorted(round(a * 100) for rate, a in rows if rate)
    q1, q3 = ordered[-(-len(ordered) // 4) - 1], ordered[-(-3 * len(ordered) // 4) - 1]
    for row in marked:
        cents = round((row["vl_total"] or 0) * 100)
        assert row["discrepante"] == (row["cd_tarifa"] == 1 and not q1 - 1.5 * (q3 - q1) <= cents <= q3 + 1.5 * (q3 - q1))
    assert len(marked) == len(rows)


def test_each_landing_day_keeps_its_own_fact(spark, tmp_path):
    def landed(day, fares):
        pickup = dt.datetime(2023, 2, 3, 4)
        values = {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup, "store_and_fwd_flag": "N"}
        rows = [tuple(fare if n == "total_amount" else values.get(n, 1) for n, _ in taxi.TRIP_SPEC) + (dt.date(2023, 6, day),) for fare in fares]
        kinds = {"timestamp": "timestamp_ntz", "float": "double"}
        rows = [tuple(float(v) if k == "float" else v for v, (_, k) in zip(r, taxi.TRIP_SPEC)) + r[-1:] for r in rows]
        return spark.createDataFrame(rows, ", ".join(f"{n} {kinds.get(k, k)}" for n, k in taxi.TRIP_SPEC) + ", ingest_date date")

    path = str(tmp_path / "history")
    both = landed(1, [10, 20]).union(landed(3, [30, -1]))
    reports.write_daily_facts(both, path)
    facts = reports.write_daily_facts(landed(3, [50]), path)
    got = sorted(tuple(r) for r in reports.restated_months(facts, both.select("ingest_date")).collect())
    assert got == [(dt.date(2023, 6, 1), 2023, 2, 2, 30.0, 15.0, None), (dt.date(2023, 6, 3), 2023, 2, 1, 50.0, 50.0, 15.0)]


def test_audit_passes_a_whole_lake_and_finds_planted_faults(spark, sf_small, tmp_path):
    lake = str(tmp_path)
    good = {r["check"]: (r["checked"], r["failed"]) for r in reports.audit_written_lake(spark, sf_small, lake).collect()}
    assert len(good) == 12 and good["vendor"][0] == good["fact_extra"][0] > 0
    assert all(good[c][1] == 0 for c in ("vendor", "rate", "payment", "store_forward", "calendar", "unique_codes", "zone_missing", "fact_missing", "fact_extra"))
    star = {t: spark.read.parquet(f"{lake}/refined/{t}") for t in ["ft_corrida_taxi", *{c[2] for c in reports.CODE_CHECKS}]}
    fact, vendors = star["ft_corrida_taxi"], star["dim_empresa"]
    star["ft_corrida_taxi"] = fact.union(fact.limit(1))
    star["dim_empresa"] = vendors.union(vendors.where("cd_empresa = 1"))
    star["dim_zona"] = star["dim_zona"].where("cd_zona <> 7")
    trips, zones = (spark.read.parquet(f"{lake}/trusted/{t}") for t in ("yellow_tripdata", "taxi_zone"))
    bad = {r["check"]: r["failed"] for r in reports.audit_tables(trips, zones, star).collect()}
    assert (bad["fact_extra"], bad["fact_missing"], bad["unique_codes"], bad["vendor"]) == (1, 0, 2, 0)
    assert bad["zone_missing"] == zones.where("LocationID = 7").count() > 0
