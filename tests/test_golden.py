"""Reports on a small hand-worked order set (see golden.py)."""

from pyspark.sql import functions as F

from funnelkit.functions.clock import ReportClock
from funnelkit.operators.levels import gated_levels, headline_metrics, region_total
from funnelkit.plans import board
from funnelkit.plans.reports import area_report, branch_report, report_backfill
from tests.golden import DAY, frames

COUNTS = ["io", "io_core", "io_alt", "re", "re_core", "re_alt", "ps", "ps_core", "ps_alt"]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("row_no").collect()]


def test_area_report(spark):
    orders, dim, targets = frames(spark)
    got = _rows(area_report(orders, dim, targets, DAY), ["row_no", "branch", "wok", *COUNTS,
                                                         "target_io", "target_re", "target_ps",
                                                         "pct_io", "pct_re", "pct_ps"])
    assert got == [
        (1, None, "A5", 1, 1, 0, 0, 0, 0, 0, 0, 0, None, None, None, None, 0.0, 0.0),
        (2, "B1", "A1", 3, 1, 1, 2, 1, 1, 1, 1, 0, 2.0, 4.0, 2.0, 50.0, 25.0, 50.0),
        (3, "B1", "A2", 1, 1, 0, 1, 1, 0, 1, 1, 0, 16.0, 4.0, 2.0, 6.2, 25.0, 50.0),
        (4, "B2", "A3", 1, 0, 1, 0, 0, 0, 0, 0, 0, 5.0, 5.0, 0.0, 0.0, 0.0, 0.0),
        (5, "B3", "A4", 0, 0, 0, 0, 0, 0, 0, 0, 0, 3.0, 3.0, 3.0, 0.0, 0.0, 0.0),
    ]


def test_branch_report(spark):
    orders, dim, targets = frames(spark)
    got = _rows(branch_report(orders, dim, targets, DAY), ["row_no", "branch", *COUNTS,
                                                           "target_io", "target_re", "target_ps",
                                                           "pct_io", "pct_re", "pct_ps"])
    assert got == [
        (1, "B1", 4, 2, 1, 3, 2, 1, 2, 2, 0, 18.0, 8.0, 4.0, 11.1, 25.0, 50.0),
        (2, "B2", 2, 1, 1, 0, 0, 0, 0, 0, 0, 5.0, 5.0, 0.0, 20.0, 0.0, 0.0),
        (3, "B3", 0, 0, 0, 0, 0, 0, 0, 0, 0, 3.0, 3.0, 3.0, 0.0, 0.0, 0.0),
    ]


def _board(spark):
    orders, dim, targets = frames(spark)
    gated = gated_levels(area_report(orders, dim, targets, DAY), branch_report(orders, dim, targets, DAY))
    total = region_total(gated.where(F.col("level") == "branch"))
    return gated, total


def test_gate_and_total(spark):
    gated, total = _board(spark)
    zeroed = {r["name"] for r in gated.where((F.col("target_io") == 0) & (F.col("pct_io") == 0)
                                             & (F.col("target_ps") == 0)).collect()}
    assert zeroed == {"A3", "A5", "B2"}
    t = total.first()
    assert [t[c] for c in COUNTS] == [6, 3, 2, 3, 2, 1, 2, 2, 0]
    assert (t["target_io"], t["target_re"], t["target_ps"]) == (21.0, 11.0, 7.0)
    h = headline_metrics(total).first()
    assert (h["io_attainment"], h["ps_attainment"], h["ps_per_io"]) == (28.6, 28.6, 33.33)


def test_scorecard(spark):
    gated, total = _board(spark)
    card = board.scorecard(gated, total, "EAST").orderBy("row_no").collect()
    assert [r["territory"] for r in card] == ["EAST", "BRANCH", "B1", "B2", "B3", "WOK", "A5", "A1", "A2", "A3", "A4"]
    top = card[0]
    assert [top[c] for c in ("io_pct", "re_pct", "ps_pct", "ps_io", "ps_re")] == \
        ["14.3%", "18.2%", "28.6%", "33.3%", "66.7%"]
    b1 = card[2]
    assert [b1[c] for c in ("io_pct", "re_pct", "ps_pct", "ps_io", "ps_re")] == \
        ["11.1%", "37.5%", "50%", "50.0%", "66.7%"]
    assert all(card[1][c] == "" for c in ("target_io", "ps_re"))
    cells = board.scorecard_cells(board.scorecard(gated, total, "EAST"))
    assert cells.count() == 11 * 17
    kinds = {r["territory"]: r["row_kind"] for r in cells.select("territory", "row_kind").distinct().collect()}
    assert kinds["BRANCH"] == "divider" and kinds["A1"] == "plain"


def test_leaderboards_and_digest(spark):
    gated, total = _board(spark)
    boards = board.leaderboards(gated)

    def order(level, milestone):
        return [r["name"] for r in boards.where((F.col("level") == level) & (F.col("milestone") == milestone))
                .orderBy("position").collect()]
    for m in ("io", "ps"):
        assert order("area", m) == ["A1", "A2", "A5", "A3", "A4"]
        assert order("branch", m) == ["B1", "B2", "B3"]
    clock = ReportClock.at("2024-01-15 14:15")
    d = board.digest(boards, headline_metrics(total), clock, "EAST").first()
    assert d["report_date"] == DAY and d["closing"] is False
    assert d["io_branch_board"].split("\n")[0].startswith("\U0001F947 B1 (18 | 4 | 11.1%)")
    for part in ("io_headline", "ps_headline", "conversion", "io_area_board", "ps_area_board"):
        assert d[part] in d["message"]


def test_backfill_matches_single_days(spark):
    orders, dim, targets = frames(spark)
    cols = ["row_no", "branch", "wok", *COUNTS, "target_io", "target_re", "target_ps", "pct_io", "pct_re", "pct_ps"]
    many = report_backfill(orders, dim, targets, "2024-01-13", "2024-01-16")
    for d in ("2024-01-13", "2024-01-14", "2024-01-15", "2024-01-16"):
        one_day = sorted(_rows(area_report(orders, dim, targets, d), cols), key=str)
        ranged = sorted(_rows(many.where(F.col("report_date") == d), cols), key=str)
        assert ranged == one_day, d


def test_one_pass_levels_equal_separate_reports(spark, data_dir):
    from funnelkit.operators.levels import target_gate
    from funnelkit.plans.reports import day_levels
    from funnelkit.sources.tables import Tables
    from funnelkit.testing.compare import normalized
    t = Tables(spark, f"{data_dir}/sf0.01")
    for orders, dim, targets, day in [(*frames(spark), DAY), (t.orders, t.territory, t.targets, "2024-06-30")]:
        one = target_gate(day_levels(orders, dim, targets, day))
        two = gated_levels(area_report(orders, dim, targets, day), branch_report(orders, dim, targets, day))
        cols = one.columns
        assert normalized([tuple(r) for r in one.collect()]) == normalized([tuple(r) for r in two.select(*cols).collect()])


def test_split_levels_equal_area_and_branch_reports(spark):
    from funnelkit.plans.reports import day_levels, split_levels
    from funnelkit.testing.compare import normalized
    orders, dim, targets = frames(spark)
    area, branch = split_levels(day_levels(orders, dim, targets, DAY))
    for got, want in ((area, area_report(orders, dim, targets, DAY)), (branch, branch_report(orders, dim, targets, DAY))):
        assert got.columns == want.columns
        assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in want.collect()])
