from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.dates import parse_feed_date
from salesmart.functions.missing import normalize_missing
from salesmart.functions.numbers import round_half_away, to_decimal, to_int
from salesmart.functions.text import too_long


def test_missing_tokens_are_exact(spark):
    values = ["", "NA", "N/A", "NULL", "NaN", "null", "None", "#N/A", " ", " NA", "na", "x", None]
    df = spark.createDataFrame([(v,) for v in values], "customer_country string")
    out = [r[0] for r in normalize_missing(df, ["customer_country"]).collect()]
    assert out == [None] * 8 + [" ", " NA", "na", "x", None]


def test_dates_accept_three_layouts_and_reject_impossible_days(spark):
    values = ["5/4/2021", "05/04/2021", "2021-05-04", "2021-05-04 10:00:00", " 2021-05-04 ",
              "2/30/2025", "2021-5-4", "12021-05-04", "4 May 2021", "", "  ", None]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    day, bad = parse_feed_date(F.col("d"))
    rows = df.select(day.alias("day"), bad.alias("bad")).collect()
    days = [str(r.day) if r.day else None for r in rows]
    assert days[:5] == ["2021-05-04"] * 5
    assert days[5:] == [None] * 7
    assert [r.bad for r in rows] == [False] * 5 + [True] * 4 + [False] * 3


def test_numbers_truncate_round_and_classify(spark):
    values = ["7", "-1.005", "1.005", "2.7", "-2.7", "1e3", " 4", "12,99", "$14.50", "x", "",
              " ", None, "99999999999", "123456789.99"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    q, qs = to_int(F.col("v"))
    t, ts = to_decimal(F.col("v"), 10, 2)
    rows = df.select(q.alias("q"), qs.alias("qs"), t.alias("t"), ts.alias("ts")).collect()
    assert [r.q for r in rows[:7]] == [7, -1, 1, 2, -2, 1000, 4]
    assert [r.t for r in rows[:3]] == [Decimal("7.00"), Decimal("-1.01"), Decimal("1.01")]
    assert [r.qs for r in rows[7:13]] == ["not_number"] * 3 + ["missing"] * 3
    assert rows[13].qs == "out_of_range" and rows[13].ts == "out_of_range"
    assert rows[14].q == 123456789 and rows[14].ts == "out_of_range"


def test_rating_overflows_after_rounding(spark):
    df = spark.createDataFrame([("9.995",), ("9.994",)], "v string")
    v, s = to_decimal(F.col("v"), 3, 2)
    rows = df.select(v.alias("v"), s.alias("s")).collect()
    assert rows[0].s == "out_of_range" and rows[1].v == Decimal("9.99")


def test_length_ignores_trailing_spaces_only(spark):
    df = spark.createDataFrame([("abc  ",), ("abcd",), ("  ab",), (None,)], "s string")
    out = [r[0] for r in df.select(too_long(F.col("s"), 3)).collect()]
    assert out == [False, True, True, False]


def test_average_rounds_once_half_away_from_zero(spark):
    rows = [(Decimal("0.01"),)] * 5000 + [(Decimal("0.00"),)] * 5001
    df = spark.createDataFrame(rows, "x decimal(10,2)")
    from pyspark.sql.types import DecimalType
    got = df.agg(round_half_away(F.sum("x"), F.count("x"), 2, DecimalType(14, 2))).first()[0]
    assert got == Decimal("0.00")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("-0.02"),)], "x decimal(10,2)")
    got = neg.agg(round_half_away(F.sum("x"), F.count("x"), 2, DecimalType(14, 2))).first()[0]
    assert got == Decimal("-0.02")
    got6 = neg.agg(round_half_away(F.sum("x"), F.count("x"), 6, DecimalType(14, 6))).first()[0]
    assert got6 == Decimal("-0.015000")


def test_numbers_round_once_and_trim_all_white_space(spark):
    values = ["1.0049999999999999999999", "2.9999999999999999999", "\t5\n", "\n", "\u00a07.5 ", "-2.9999999999999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    q, qs = to_int(F.col("v"))
    rows = df.select(q, to_decimal(F.col("v"), 10, 2)[0], qs).collect()
    assert [r[0] for r in rows] == [1, 2, 5, None, 7, -2]
    assert [r[1] for r in rows] == [Decimal("1.00"), Decimal("3.00"), Decimal("5.00"), None, Decimal("7.50"), Decimal("-3.00")]
    assert rows[3][2] == "missing"


def test_numbers_with_exponents_are_written_out_before_rounding(spark):
    want = {
        "1.0049999999999999999999e0": ("1.00", 1), "2.9999999999999999999e0": ("3.00", 2), "0.00010049999999999999999999E+4": ("1.00", 1),
        "123456789012345678901234567890e-28": ("12.35", 12), "-1005e-3": ("-1.01", -1), "5.e0": ("5.00", 5), ".5e1": ("5.00", 5),
        "0e999999999999": ("0.00", 0), "1e-999999999999": ("0.00", 0), "1e999999999999": (None, None), "000012e1": ("120.00", 120), "1e3": ("1000.00", 1000)}
    df = spark.createDataFrame([(v,) for v in want], "v string")
    rows = df.select("v", to_decimal(F.col("v"), 10, 2)[0].alias("d"), to_int(F.col("v"))[0].alias("i")).collect()
    assert {r.v: (r.d, r.i) for r in rows} == {k: (d and Decimal(d), i) for k, (d, i) in want.items()}


def test_any_white_space_around_a_date_is_trimmed(spark):
    df = spark.createDataFrame([("\t",), ("\t2021-05-04\u00a0",), ("\u2003 5/4/2021\n",)], "d string")
    day, bad = parse_feed_date(F.col("d"))
    assert [(str(r[0]), r[1]) for r in df.select(day, bad).collect()] == [("None", False), ("2021-05-04", False), ("2021-05-04", False)]


def test_a_number_is_converted_once_for_its_value_and_status(spark):
    df = spark.createDataFrame([("7",)], "v string")
    for number in (to_int(F.col("v")), to_decimal(F.col("v"), 10, 2)):
        plan = df.select(*number)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") <= 12  # those of two equal structs, which Spark computes once


def test_dates_of_plain_numbers_are_cast_not_parsed(spark):
    want = {"2/29/2024": "2024-02-29", "2/29/2023": None, "2024-02-29 23:59:59": "2024-02-29", "2024-02-29 24:00:00": None, "13/1/2024": None, "0/1/2024": None, "1/1/2024\n": "2024-01-01"}
    df = spark.createDataFrame([(v,) for v in want], "d string")
    day, bad = parse_feed_date(F.col("d"))
    found = df.select("d", day.alias("day"), bad.alias("bad"))
    assert {r.d: (r.day and str(r.day), r.bad) for r in found.collect()} == {d: (v, v is None) for d, v in want.items()}
    assert "timestamp" not in found._jdf.queryExecution().optimizedPlan().toString().lower()  # a parser takes many times as long


def test_numbers_at_the_edge_of_their_type(spark):
    want = {"99999999.99": ("99999999.99", "ok"), "100000000": (None, "out_of_range"), "99999999.995": (None, "out_of_range"), "5.": ("5.00", "ok"), ".5": ("0.50", "ok"),
            "-.5": ("-0.50", "ok"), "-0.05": ("-0.05", "ok"), "-": (None, "not_number"), ".": (None, "not_number"), "7\n": ("7.00", "ok"), "+7": ("7.00", "ok")}
    df = spark.createDataFrame([(v,) for v in want], "v string")
    value, status = to_decimal(F.col("v"), 10, 2)
    assert {r.v: (r.d, r.s) for r in df.select("v", value.alias("d"), status.alias("s")).collect()} == {v: (d and Decimal(d), s) for v, (d, s) in want.items()}
