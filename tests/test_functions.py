import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.functions.classes import normalize_key, product_class
from funnelkit.functions.clock import ReportClock, day_type, is_closing, period_key, report_date
from funnelkit.functions.display import leaderboard_line, podium_marker, row_kind, status_band
from funnelkit.functions.numbers import (
    attainment, headline_ratio, lenient_double, number_text, percent_text, round_half_even, round_half_up,
)


def one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_lenient_double(spark):
    rows = [("12abc",), ("n/a",), ("",), ("1,5",), (None,), (" 7.25",), ("-3",), ("12.",), (".5",)]
    got = one(spark, lenient_double("s"), rows, "s string")
    assert got == [12.0, 0.0, 0.0, 1.0, None, 7.25, -3.0, 12.0, 0.5]


def test_percent_text(spark):
    rows = [(1, 16), (1, 2), (0, 5), (5, 0), (2, 3)]
    assert one(spark, percent_text("a", "b"), rows, "a long, b long") == ["6.3%", "50.0%", "0.0%", "0%", "66.7%"]


def test_headline_ratio(spark):
    rows = [(0.0, 0.0), (5.0, 0.0), (6.0, 21.0), (2.0, 6.0)]
    assert one(spark, headline_ratio("a", "b", 1), rows, "a double, b double") == [0.0, None, 28.6, 33.3]
    assert one(spark, headline_ratio("a", "b", 2), rows[3:], "a double, b double") == [33.33]


def test_rounding(spark):
    rows = [(6.25,), (2.5,), (3.5,), (0.05,)]
    assert one(spark, round_half_even("x", 1), rows, "x double")[:1] == [6.2]
    assert one(spark, round_half_even("x", 0), rows, "x double")[1:3] == [2.0, 4.0]
    assert one(spark, round_half_up("x", 1), rows, "x double")[:1] == [6.3]


def test_attainment(spark):
    rows = [(1, 16.0), (0, None), (1, None), (3, 0.0), (2, 18.0)]
    assert one(spark, attainment("a", "t"), rows, "a long, t double") == [6.2, 0.0, None, 0.0, 11.1]


def test_number_text(spark):
    rows = [(18.0,), (6.2,), (0.0,), (None,), (1234567.5,)]
    assert one(spark, number_text("x"), rows, "x double") == ["18", "6.2", "0", None, "1234567.5"]


def test_status_band(spark):
    rows = [("49.9%",), ("50%",), ("100.0%",), ("0",), ("7",), ("",), (None,), ("0%",)]
    assert one(spark, status_band("v"), rows, "v string") == ["low", "mid", "high", "low", None, None, None, "low"]


def test_row_kind(spark):
    rows = [("NATIONAL",), ("BRANCH",), ("WOK",), ("branch",), (None,), ("A1",)]
    assert one(spark, row_kind("t"), rows, "t string") == ["highlight", "divider", "divider", "plain", "plain", "plain"]


def test_podium_and_line(spark):
    rows = [(1, "B1", 18.0, 4, 11.1), (4, None, 0.0, 0, 0.0)]
    got = spark.createDataFrame(rows, "p int, n string, t double, a long, c double").select(
        leaderboard_line(podium_marker("p"), F.col("n"), F.col("t"), F.col("a"), F.col("c"))).collect()
    assert got[0][0] == "\U0001F947 B1 (18 | 4 | 11.1%)"
    assert got[1][0] == "\U0001F539 null (0 | 0 | 0%)"


def test_product_class_ignores_case(spark):
    rows = [("ORBIT Star",), ("orbit star",), ("Eznet 10M",), ("Fiber",), (None,)]
    assert one(spark, product_class("p", ("orbit", "eznet")), rows, "p string") == ["alt", "alt", "alt", "core", None]


def test_normalize_key(spark):
    # no-break space and a tab inside; made up for the test
    rows = [("\u00a0 east\u00a0 alt\t",), ("EAST-ALT",)]
    assert one(spark, normalize_key("k"), rows, "k string") == ["EAST ALT", "EAST-ALT"]


@pytest.mark.parametrize("as_of, closing, day, period, kind", [
    ("2024-01-15 14:15", False, "2024-01-15", "202401", "weekdays"),
    ("2024-01-15 08:15", True, "2024-01-14", "202401", "weekend"),
    ("2024-01-15 08:16", False, "2024-01-15", "202401", "weekdays"),
    ("2024-01-01 08:15", True, "2023-12-31", "202312", "weekend"),
    ("2024-01-01 10:15", False, "2024-01-01", "202401", "weekdays"),
])
def test_clock(spark, as_of, closing, day, period, kind):
    c = ReportClock.at(as_of)
    assert (c.closing, c.report_date.isoformat(), c.period, c.day_type) == (closing, day, period, kind)
    df = spark.createDataFrame([(dt.datetime.fromisoformat(as_of),)], "a timestamp_ntz")
    d = report_date("a")
    row = df.select(is_closing("a"), d, period_key(d), day_type(d)).first()
    assert (row[0], row[1].isoformat(), row[2], row[3]) == (closing, day, period, kind)


def test_scheduled_runs_match_python_clock(spark):
    from funnelkit.plans.calendar import report_clock, scheduled_runs
    days = [(dt.date(2023, 12, 31),), (dt.date(2023, 12, 31),), (None,), (dt.date(2024, 1, 2),)]
    rows = report_clock(scheduled_runs(spark.createDataFrame(days, "event_date date"))).collect()
    assert len(rows) == 30
    for r in rows:
        clock = ReportClock.at(r["as_of"])
        assert (clock.report_date, clock.period, clock.day_type, clock.closing, clock.label) == tuple(r)[1:]
    assert {r["report_date"] for r in rows} == {dt.date(2023, 12, 31), dt.date(2024, 1, 2)}


def test_number_text_has_no_exponent(spark):
    rows = spark.createDataFrame([(12345678.5, "12345678.5"), (0.0005, "0.0005"), (3.0, "3"), (None, None), (-0.1, "-0.1")], "x double, said string")
    assert rows.where(~number_text("x").eqNullSafe(F.col("said"))).count() == 0


def test_target_sums_do_not_depend_on_row_order(spark):
    from funnelkit.operators.levels import exact_whole_sum
    parts = [0.1, 0.2, 0.3, 0.7, 1.1, 1.3, 1.2, 1.6]  # 6.5 exactly
    for order in (parts, parts[::-1], sorted(parts, key=lambda x: x * 7 % 1)):
        assert spark.createDataFrame([(x,) for x in order], "x double").coalesce(1).agg(exact_whole_sum(F.col("x"))).first()[0] == 6.0
