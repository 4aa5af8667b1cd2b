import datetime as dt

from pyspark.sql import functions as F

from strata.operators import star
from strata.plans import taxi


def test_number_rows_is_gap_free_across_partitions(spark):
    rows = [(i % 97 if i % 13 else None, f"k{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    out = star.number_rows(df, [F.col("a").asc_nulls_first(), F.col("b")], "n").collect()
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    got = sorted(out, key=lambda r: r.n)
    assert [r.n for r in got] == list(range(1, 2001))
    assert [(r.a, r.b) for r in got] == expected


def test_dimension_keys_null_first(spark):
    df = spark.createDataFrame([(2, "b"), (None, "Blank"), (1, "a"), (2, "b")], "code int, label string")
    out = star.dimension(df, "code", ["label"], "sk").orderBy("sk").collect()
    assert [(r.sk, r.code) for r in out] == [(1, None), (2, 1), (3, 2)]


def test_calendar_bounds_and_days(spark):
    empty = spark.createDataFrame([], "ts_inicio_corrida timestamp_ntz, ts_fim_corrida timestamp_ntz")
    assert star.dim_calendar(star.calendar_bounds(empty, "ts_inicio_corrida", "ts_fim_corrida")).count() == 0
    trips = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 11))], "ts_inicio_corrida timestamp_ntz, ts_fim_corrida timestamp_ntz"
    )
    cal = taxi.calendar(trips)
    assert cal.count() == 366
    row = cal.where(F.col("dt_calendario") == dt.date(2024, 11, 5)).first()
    assert (row.ano, row.mes, row.dia, row.trimestre, row.ano_mes) == (2024, 11, 5, 4, 202411)


def test_attach_keeps_rows_and_matches_null_codes(spark):
    fact = spark.createDataFrame([(1,), (None,), (9,), (1,)], "cd_empresa int")
    dim = spark.createDataFrame([(1, "one"), (None, "Blank")], "cd_empresa int, ds_empresa string")
    out = star.attach(fact, dim, "cd_empresa", "cd_empresa", {"ds_empresa": "ds_empresa"}).collect()
    assert sorted([(r.cd_empresa or -1, r.ds_empresa or "") for r in out]) == [(-1, "Blank"), (1, "one"), (1, "one"), (9, "")]


def test_slice_never_multiplies_rows(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (3,)], "z int")
    dim = spark.createDataFrame([(2, "B"), (2, "B"), (3, "C"), (1, "b")], "id int, borough string")
    out = star.slice_fact(fact, dim, "z", "id", F.col("borough") == "B")
    assert sorted(r.z for r in out.collect()) == [2, 2]


def test_zone_dimension_prefers_newest_then_greatest_text(spark):
    zones = spark.createDataFrame(
        [
            ("1", "A", "Old", "x", dt.date(2023, 1, 1)),
            ("1", "A", "New", "x", dt.date(2023, 2, 1)),
            ("1", "A", "Newer", "x", dt.date(2023, 2, 1)),
            ("x", "B", "Bad id", "y", dt.date(2023, 1, 1)),
            (" 2 ", "C", " padded ", "N/A", dt.date(2023, 1, 1)),
        ],
        "LocationID string, Borough string, Zone string, service_zone string, ingest_date date",
    )
    out = taxi.zone_dimension(taxi.trusted_zones(zones)).orderBy("sk_zona").collect()
    assert [(r.sk_zona, r.cd_zona, r.ds_zona) for r in out] == [(1, None, "Bad id"), (2, 1, "Newer"), (3, 2, " padded ")]
    assert out[2].ds_zona_servico == "N/A"


def test_number_rows_restarts_within_groups(spark):
    rows = [(f"g{i % 3}", (i * 7919) % 1000 if i % 11 else None) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, v int").dropDuplicates().repartition(5)
    out = star.number_rows(df, [F.col("v").asc_nulls_first()], "n", within=["g"]).collect()
    for g in ("g0", "g1", "g2"):
        part = sorted((r for r in out if r.g == g), key=lambda r: r.n)
        values = [r.v for r in part]
        assert [r.n for r in part] == list(range(1, len(part) + 1))
        assert values == sorted(values, key=lambda v: (v is not None, v if v is not None else 0))


def test_one_pass_dimensions_equal_separate_ones(spark, sf_mid, odd_dir):
    for root in (sf_mid, odd_dir):
        business = taxi.load_business(spark, root)
        dims, bounds = taxi.coded_dimensions(business)
        for table, _sk, _code, _label in taxi.CODED_DIMENSIONS:
            one = sorted(tuple(r) for r in dims[table].collect())
            separate = sorted(tuple(r) for r in taxi.coded_dimension(business, table).collect())
            assert one == separate, table
        assert bounds.collect() == star.calendar_bounds(business, taxi.PICKUP, taxi.DROPOFF).collect()
