"""Daily standings against the boards of the day and a plain ranking."""

import datetime as dt
from collections import defaultdict

import pytest

from funnelkit.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standings(spark, data_dir, folder):
    root, last = f"{data_dir}/{folder}", dt.date(2024, 5, 14)
    rows = jobs.standings_history_job(spark, root, last - dt.timedelta(days=2), last).collect()
    assert {r.report_date for r in rows} == {last - dt.timedelta(days=k) for k in range(3)}
    places, boards = {}, defaultdict(list)
    for r in rows:
        places[r.report_date, r.level, r.name, r.milestone, r.numerator] = r.position
        boards[r.report_date, r.level, r.milestone, r.numerator].append(r)
    for board in boards.values():
        ranked = sorted(board, key=lambda r: r.position)
        assert [r.position for r in ranked] == list(range(1, len(board) + 1))
        assert all(a.pct >= b.pct for a, b in zip(ranked, ranked[1:])) and sum(r.moved for r in board) == 0
    for (day, *key), position in places.items():
        before = places.get((day - dt.timedelta(days=1), *key))
        moved = next(r.moved for r in boards[day, key[0], key[2], key[3]] if r.name == key[1])
        assert before is None or moved == before - position
    for r in jobs.leaderboards_job(spark, root, last).collect():
        assert places[last, r.level, r.name, r.milestone, "core"] == r.position
