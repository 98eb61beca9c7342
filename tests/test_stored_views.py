"""Stored views after each of several loads, against the same views built from scratch."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtlake.plans import landed, loads, stored_views
from courtlake.plans.league import League
from courtlake.plans.stored_views import StoredViews
from tests.conftest import data_dir
from tests.helpers import normalize

ROOT = "sf0.001"


def assert_current(spark, stored, warehouse, names=None):
    session = spark.newSession()
    for name, build in League.from_warehouse(spark, warehouse).published_views().items():
        if names is None or name in names:
            found = session.table(f"{stored.database}.{name}")
            assert found.columns == build().columns
            assert normalize(found.collect()) == normalize(build().collect()), name


def load(spark, warehouse, start=None, end=None):
    for table in loads.FACT_TABLES:
        loads.load_fact_table(spark, data_dir(ROOT), warehouse, table, start, end)
    loads.build_dimensions(spark, data_dir(ROOT), warehouse)


def test_views_stay_current_whatever_the_order_of_loads(spark, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    stored = StoredViews(spark, warehouse, os.path.join(scratch, "views"), "stored_views_by_load")
    middle, late = dt.date(2025, 12, 25), dt.date(2026, 2, 1)
    for start, end in [(middle, late), (late, None), (None, None)]:  # the oldest games come last
        load(spark, warehouse, start, end)
        assert all(stored.refresh().values())
        assert_current(spark, stored, warehouse)
    assert stored.version() == 3
    stored.refresh()  # nothing new
    assert stored.version() == 3
    assert_current(spark, stored, warehouse, ["player_averages", "team_game_results", "player_rolling_averages"])


def test_a_failing_view_stops_no_other_and_recovers(spark, scratch, monkeypatch):
    warehouse = os.path.join(scratch, "warehouse")
    stored = StoredViews(spark, warehouse, os.path.join(scratch, "views"), "stored_views_with_failure")
    load(spark, warehouse, None, dt.date(2025, 11, 20))

    def fail(sums, league):
        raise ValueError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setitem(stored_views.SUMMED, "team_records", ("records", fail))
        assert [name for name, done in stored.refresh().items() if not done] == ["team_records"]
    assert [name for name, count in stored.row_counts().items() if count is None] == ["team_records"]
    load(spark, warehouse, None, dt.date(2025, 12, 1))
    assert all(stored.refresh().values())
    assert_current(spark, stored, warehouse, ["team_records", "team_vs_team"])


def test_an_unfinished_refresh_is_done_again(spark, scratch, monkeypatch):
    warehouse = os.path.join(scratch, "warehouse")
    stored = StoredViews(spark, warehouse, os.path.join(scratch, "views"), "stored_views_unfinished")
    load(spark, warehouse, None, dt.date(2025, 12, 1))
    stored.refresh()
    load(spark, warehouse, None, dt.date(2026, 1, 15))
    with monkeypatch.context() as patch:
        patch.setattr(StoredViews, "_add_trailing", lambda self, lines, version: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.refresh()
    assert stored.version() == 1
    assert all(stored.refresh().values())
    assert_current(spark, stored, warehouse, ["player_averages", "team_game_results", "game_shot_zones"])


def test_the_second_load_reads_later_dates_only(spark, monkeypatch):
    class Views:
        def __init__(self, *args):
            pass

        def refresh(self):
            pass

        def row_counts(self):
            return {"team_records": len(ranges)}

    ranges = []
    monkeypatch.setattr(landed, "StoredViews", Views)
    monkeypatch.setattr(loads, "build_dimensions", lambda *args: None)
    monkeypatch.setattr(loads, "load_fact_table", lambda spark, root, warehouse, table, start=None, end=None: ranges.append((start, end)))
    day = dt.date(2025, 12, 25)
    assert [tuple(row) for row in landed.store_views(spark, data_dir(ROOT), day).collect()] == [("team_records", 3, 6)]
    assert set(ranges) == {(None, day), (dt.date(2025, 12, 26), None)}
