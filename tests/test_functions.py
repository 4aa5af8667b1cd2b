import math
import random


from strata.functions import decode, float_text, parse_float_text, parse_int_text, parse_timestamp_text, strip_space
from strata.functions.parse import parse_whole_text


def test_int_text_cuts_toward_zero_and_nulls_tokens(spark):
    df = spark.createDataFrame([(v,) for v in ["1.0", "1.9", "-1.9", "nan", "None", "x", " 2 ", "", None, "1e2"]], "v string")
    got = [r[0] for r in df.select(parse_int_text("v")).collect()]
    assert got == [1, 1, -1, None, None, None, 2, None, None, 100]


def test_float_and_time_text(spark):
    df = spark.createDataFrame([("21.05", "2023-01-02 03:04:05"), ("nan", "NaT"), (" 3.5 ", " 2023-05-31 00:00:00 ")], "f string, t string")
    rows = df.select(parse_float_text("f").alias("f"), parse_timestamp_text("t").alias("t")).collect()
    assert math.isclose(rows[0].f, 21.05, rel_tol=1e-6)
    assert rows[1].f is None and rows[1].t is None
    assert rows[2].f == 3.5 and str(rows[2].t) == "2023-05-31 00:00:00"


def test_whole_text_rejects_fractions(spark):
    df = spark.createDataFrame([(v,) for v in [" 12", "1.5", "x", "-3", None]], "v string")
    assert [r[0] for r in df.select(parse_whole_text("v")).collect()] == [12, None, None, -3, None]


def test_decode_is_exact_and_defaults(spark):
    df = spark.createDataFrame([("Y",), ("y",), (None,), ("N",)], "f string")
    labels = [r[0] for r in df.select(decode("f", {"Y": "yes", "N": "no"}, "Blank")).collect()]
    assert labels == ["yes", "Blank", "Blank", "no"]


def test_strip_space_removes_unicode_white_space(spark):
    # Made-up text with tabs, newlines and no-break spaces around it.
    df = spark.createDataFrame([("\n\t  olá mundo 　\r\n",), ("   ",)], "s string")
    assert [r[0] for r in df.select(strip_space("s")).collect()] == ["olá mundo", ""]


def _significant_digits(v: float) -> int:
    mantissa = repr(v).split("e")[0].replace("-", "").replace(".", "").lstrip("0")
    return len(mantissa.rstrip("0")) or 1


def test_float_text_matches_python_repr(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-1e3, 1e3), rng.randint(0, 6)) for _ in range(300)]
    values += [float(f"{10 ** rng.uniform(-12, 20):.{rng.randint(1, 16)}g}") for _ in range(300)]
    values += [0.0, -0.0, 1e7, 1e16, 1e-4, 1e-5, 123.0, 0.1 + 0.2, 1.2967862639545693e17]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for v, text in df.select("x", float_text("x")).collect():
        assert text == repr(v), (v, text)


def test_float_text_matches_repr_at_full_precision(spark):
    rng = random.Random(11)
    values = [rng.uniform(-1, 1) * 10 ** rng.uniform(-10, 20) for _ in range(500)] + [5e-324, -2.5e-310]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for v, text in df.select("x", float_text("x")).collect():
        assert text == repr(v), (v, text)
        assert _significant_digits(float(text)) <= 17


def test_landed_text_that_only_looks_like_a_value(spark):
    from strata.functions import parse

    df = spark.createDataFrame([("5d",), ("0x1p3",), ("2023",), ("2023-01-01 00:00:00+05:00",), (" 1.9 ",), ("2023-01-01 10:00:00",)], "t string")
    rows = df.select(parse.parse_int_text("t"), parse.parse_float_text("t"), parse.parse_timestamp_text("t").cast("string")).collect()
    assert [r[0] for r in rows] == [None, None, 2023, None, 1, None]
    assert [r[1] is None for r in rows] == [True, True, False, True, False, True]
    assert [r[2] for r in rows] == [None] * 5 + ["2023-01-01 10:00:00"]
