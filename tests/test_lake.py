import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from strata.operators import sqlstar
from strata.sources import catalog, files, lake


def _scratch():
    return tempfile.mkdtemp(prefix="strata-test-")


def test_land_monthly_replaces_only_its_day(spark):
    root = _scratch()
    for m, n in ((1, 3), (2, 2)):
        spark.createDataFrame([(i, float(i)) for i in range(n)] + [(0, 0.0)], "VendorID long, fare double").write.parquet(
            f"{root}/src/trips_2023-{m:02d}.parquet"
        )
    template = f"{root}/src/trips_{{year}}-{{month:02d}}.parquet"
    d1, d2 = dt.date(2023, 6, 1), dt.date(2023, 6, 2)
    first = {r.file_name: r.rows for r in lake.land_monthly(spark, template, f"{root}/landing", d1, months=[1, 2]).collect()}
    again = {r.file_name: r.rows for r in lake.land_monthly(spark, template, f"{root}/landing", d1, months=[1, 2]).collect()}
    lake.land_monthly(spark, template, f"{root}/landing", d2, months=[1], text=True)
    assert first == again == {"trips_2023-01.parquet": 4, "trips_2023-02.parquet": 3}
    days = {r.ingest_date: r.n for r in lake.read_history(spark, f"{root}/landing", "trips").groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert days == {d1: 7, d2: 4}
    text = lake.read_snapshot(spark, f"{root}/landing", "trips", d2)
    assert dict(text.dtypes)["fare"] == "string" and {r.fare for r in text.collect()} == {"0.0", "1.0", "2.0"}
    with pytest.raises(Exception):
        lake.land_monthly(spark, template, f"{root}/landing", d2, months=[1, 3])
    assert lake.read_snapshot(spark, f"{root}/landing", "trips", d2).count() == 4


def test_land_lookup_keeps_text_exactly(spark):
    root = _scratch()
    rows = [("1", " Padded ", "São Paulo", "N/A"), ("2", "", None, "a,b \"q\"")]
    src = spark.createDataFrame(rows, "LocationID string, Borough string, Zone string, service_zone string")
    src.coalesce(1).write.options(**lake.CSV_WRITE).csv(f"{root}/lookup.csv")
    out = lake.land_lookup(spark, f"{root}/lookup.csv", f"{root}/landing", dt.date(2023, 6, 1)).orderBy("LocationID").collect()
    assert [tuple(r)[:4] for r in out] == rows


def test_union_periods_tolerates_drift(spark):
    a = spark.createDataFrame([(1, 2)], "VendorID long, passenger_count long").withColumn("source_file", F.lit("a"))
    b = spark.createDataFrame([(2, 1.0)], "vendorid long, passenger_count double").withColumn("source_file", F.lit("b"))
    c = spark.createDataFrame([(None,)], "VendorID long").withColumn("source_file", F.lit("c"))
    out = {r.source_file: (r.VendorID, r.passenger_count) for r in lake.union_periods([a, b, c], ["VendorID", "passenger_count"]).collect()}
    assert out == {"a": ("1", "2"), "b": ("2", "1.0"), "c": (None, None)}


def test_csv_lines_and_export(spark):
    # Made-up cells exercising quoting rules.
    df = spark.createDataFrame(
        [("2", "a,b"), ("1", 'say "hi"'), ("3", "line\nbreak"), ("4", "  padded  "), ("5", None)], "id string, content string"
    )
    lines = files.csv_lines(df, [F.col("id")])
    got = [r.line for r in lines.orderBy("record_no").collect()]
    assert got == ["id,content", '1,"say ""hi"""', '2,"a,b"', '3,"line\nbreak"', "4,  padded  ", "5,"]
    out = os.path.join(_scratch(), "out.csv")
    files.export_csv(lines, out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read() == "\n".join(got) + "\n"


def test_list_objects_includes_hidden_names(spark):
    root = _scratch()
    for rel in ("empresa/c/a.txt", "empresa/c/_x.md", "empresa/.h/b.pdf"):
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write("x")
    listed = sorted(r.path.rsplit(root, 1)[1] for r in files.list_objects(spark, root).collect())
    assert listed == ["/empresa/.h/b.pdf", "/empresa/c/_x.md", "/empresa/c/a.txt"]


def test_read_only_query_rejects_commands_and_caps_rows(spark):
    sqlstar.register_tables({"t_numbers": spark.range(100).withColumnRenamed("id", "n")})
    out = sqlstar.read_only_query(spark, "SELECT n FROM t_numbers WHERE n >= %(lo)s ORDER BY n;", {"lo": 10, "unused": 1}, 5, ["t_numbers"])
    assert [r.n for r in out.collect()] == [10, 11, 12, 13, 14]
    for bad in ("DROP TABLE t_numbers", "SELECT 1; SELECT 2", "CREATE TABLE x AS SELECT 1"):
        with pytest.raises(Exception):
            sqlstar.read_only_query(spark, bad, {}, 5, ["t_numbers"])
    assert spark.catalog.tableExists("t_numbers")


def test_register_layer_discovers_partitions(spark):
    root = _scratch()
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, y string")
    lake.write_snapshot(df, root, "trips", dt.date(2023, 6, 1))
    lake.write_snapshot(df, root, "trips", dt.date(2023, 6, 2))
    report = catalog.register_layer(spark, "landing_test", {"trips": f"{root}/trips"}, f"{root}/catalog.db", partitioned={"trips": True})
    cols = [(r.position, r.column_name, r.data_type) for r in report.orderBy("position").collect()]
    assert cols[:2] == [(1, "x", "int"), (2, "y", "string")] and [c[1] for c in cols[2:]] == ["year", "month", "day"]
    assert spark.table("landing_test.trips").count() == 4


def test_command_line_report(spark, sf_small):
    from strata import cli

    out = os.path.join(_scratch(), "q1")
    cli.main(["report", "monthly_avg_fare", "--root", sf_small, "--out", out])
    assert spark.read.parquet(out).count() == 5


# The queries below are made-up attempts to read or run something beyond the given tables.
ESCAPES = [
    "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
    "SELECT (SELECT max(java_method('java.lang.System', 'getProperty', 'user.dir'))) FROM trips",
    "SELECT * FROM parquet.`/any/path`",
    "SELECT * FROM trips WHERE EXISTS (SELECT 1 FROM other)",
    "WITH a AS (SELECT * FROM other) SELECT * FROM a",
    "WITH other AS (SELECT * FROM other) SELECT * FROM other",
    "SELECT * FROM trips JOIN (SELECT * FROM json.`/any/path`) USING (id)",
    "SELECT IDENTIFIER('reflect')('java.lang.System', 'getProperty', 'user.dir')",
    "SELECT IDENTIFIER(%(name)s)('java.lang.System', 'getProperty', 'user.dir') FROM trips",
    "SELECT * FROM (SELECT id FROM trips ORDER BY IDENTIFIER('ref' || 'lect')('java.lang.System', 'lineSeparator'))",
    "SELECT sum(id) FILTER (WHERE input_file_name() > '') FROM trips",
    "SELECT transform(array(1), x -> try_reflect('java.lang.System', 'lineSeparator')) FROM trips",
    "SELECT * FROM range(3)",
    "SELECT * FROM global_temp.other",
    "TABLE other",
]
COMPUTED_SOURCES = ["SELECT * FROM IDENTIFIER('parquet.`/any/path`')", "SELECT * FROM IDENTIFIER(%(name)s)", "EXECUTE IMMEDIATE 'SELECT 1'"]


@pytest.mark.parametrize("sql", ESCAPES)
def test_queries_stay_within_their_tables(spark, sql):
    sqlstar.register_tables({"trips": spark.range(3), "other": spark.range(3)})
    with pytest.raises(PermissionError):
        sqlstar.read_only_query(spark, sql, {"name": "reflect"}, tables=["trips"])


@pytest.mark.parametrize("sql", COMPUTED_SOURCES)
def test_computed_sources_are_no_queries(spark, sql):
    with pytest.raises((ValueError, ParseException)):
        sqlstar.read_only_query(spark, sql, {"name": "other"}, tables=["trips"])


def test_names_with_schema_and_quotes(spark):
    sqlstar.register_tables({"trips": spark.range(3)})
    sql = """SELECT max("id"), 'refined.trips' AS t FROM "refined"."trips" -- refined.trips
        WHERE refined.trips.id < 2 AND id IN (SELECT id FROM Refined.TRIPS)"""
    assert sqlstar.read_only_query(spark, sql, tables=["trips"], schema="refined").collect() == [(1, "refined.trips")]


SOURCES = {
    "SELECT 1": [],
    "select * from Trips t join refined.trips u using (id)": ["refined.trips", "trips"],
    "WITH a AS (SELECT * FROM trips), b AS (SELECT * FROM a) SELECT * FROM b, a": ["trips"],
    "WITH trips AS (SELECT * FROM trips) SELECT * FROM trips": ["trips"],
    "WITH RECURSIVE n AS (SELECT 1 AS i UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT * FROM n": [],
    "SELECT * FROM (WITH a AS (SELECT 1) SELECT * FROM a) x, a": ["a"],
    "WITH a AS (WITH b AS (SELECT * FROM c) SELECT * FROM b) SELECT * FROM a WHERE EXISTS (SELECT 1 FROM b)": ["b", "c"],
    "SELECT (SELECT max(x) FROM d), CASE WHEN id IN (SELECT id FROM e) THEN 1 END FROM trips": ["d", "e", "trips"],
    "SELECT * FROM \"Other\".\"Trips\" -- FROM z\n WHERE a = 'FROM y' /* FROM w */": ["other.trips"],
    "SELECT * FROM generate_series(1, %(k)s) g, trips": ["generate_series", "trips"],
    "SELECT 1; SELECT * FROM other;": ["other"],
    "SELECT a b c": None,
    "SELECT 1; SET x = 1": None,
    "SELECT 1; TABLE other": ["other"],
}


def test_sources_of_queries(spark):
    found = sqlstar.list_sources(spark, spark.createDataFrame([(s,) for s in [*SOURCES, *SOURCES, None]], "sql string"), ["trips"], "refined")
    rows = {r["sql"]: (r["tables"], r["within"]) for r in found.collect()}
    assert rows == {sql: (names, names is not None and {*names} <= {"trips", "refined.trips"}) for sql, names in SOURCES.items()}


def test_query_results_keep_repeated_columns_and_tell_of_cuts(spark):
    sqlstar.register_tables({"trips": spark.range(3)})
    queries = [
        ("WITH t AS (SELECT id FROM trips) SELECT a.id, b.id FROM t a JOIN lake.trips b ON a.id = b.id ORDER BY a.id", None),
        ("SELECT id FROM trips WHERE id = %(id)s", '{"id": 1}'), ("SELECT nothing FROM trips", None),
    ]
    rows = sqlstar.run_queries(spark, spark.createDataFrame(queries, "sql string, params string"), ["trips"], max_rows=2, schema="lake").collect()
    joined, one, failed = (next(r for r in rows if r["sql"] == q[0]) for q in queries)
    assert (joined["columns"], joined["rows"], joined["truncated"]) == (["id", "id_2"], '[{"id": 0, "id_2": 0}, {"id": 1, "id_2": 1}]', True)
    assert (one["rows"], one["truncated"]) == ('[{"id": 1}]', False)
    assert not failed["ok"] and "nothing" in failed["error"]


def test_lookup_with_standard_quotes(spark):
    root = _scratch()
    with open(f"{root}/lookup.csv", "w") as out:
        out.write('LocationID,Zone\n1,"The ""Hub"", East"\n2,back\\slash\n')
    landed = lake.land_lookup(spark, f"{root}/lookup.csv", f"{root}/landing", dt.date(2023, 6, 1))
    assert {r["LocationID"]: r["Zone"] for r in landed.collect()} == {"1": 'The "Hub", East', "2": "back\\slash"}


def test_month_without_rows_is_listed(spark):
    root = _scratch()
    for month, rows in ((1, 2), (2, 0)):
        spark.range(rows).write.parquet(f"{root}/trips-{month}.parquet")
    landed = lake.land_monthly(spark, f"{root}/trips-{{month}}.parquet", f"{root}/landing", dt.date(2023, 6, 1), months=[1, 2])
    assert {r["file_name"]: r["rows"] for r in landed.collect()} == {"trips-1.parquet": 2, "trips-2.parquet": 0}
