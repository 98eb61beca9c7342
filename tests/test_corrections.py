"""Corrections of stored box scores, against plain Python over the landed lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from courtlake.operators import corrections, loading
from courtlake.plans import corrections as job
from courtlake.plans import loads
from courtlake.sources.feeds import Feeds
from courtlake.sources.tables import read_table, replace_partitions
from tests.conftest import data_dir
from tests.helpers import normalize


def sent_lines(feeds):
    """Every cleaned line of final games, by game and player, oldest first."""
    lines = loading.played(loading.conform_box_lines(loading.only_final(feeds.box, feeds.scoreboard)))
    found = {}
    for row in sorted(lines.distinct().collect(), key=lambda row: row.seq):
        found.setdefault((row.game_id, row.player_id), []).append(row)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_lines_follow_the_latest_ones(spark, scratch, scale):
    root = data_dir(scale)
    loads.load_fact_table(spark, root, scratch, "box_scores")
    sent = sent_lines(Feeds(spark, root))
    expected = [
        (lines[-1].game_date, *key, stat, *(None if line[stat] is None else float(line[stat]) for line in (lines[0], lines[-1])))
        for key, lines in sent.items()
        for stat in corrections.STATS
        if lines[0][stat] != lines[-1][stat]
    ]
    changes = job.apply_stat_corrections(spark, root, scratch)
    assert normalize(changes.collect()) == normalize(expected) and expected
    stored = read_table(spark, os.path.join(scratch, "box_scores")).select(*loading.BOX_COLUMNS)
    after = normalize(stored.collect())
    assert after == normalize(tuple(lines[-1][c] for c in loading.BOX_COLUMNS) for lines in sent.values())
    log = read_table(spark, os.path.join(scratch, job.CORRECTIONS)).select(*changes.columns)
    assert normalize(log.collect()) == normalize(expected)

    files = {f for _, _, names in os.walk(os.path.join(scratch, "box_scores")) for f in names}
    assert job.apply_stat_corrections(spark, root, scratch).count() == 0
    assert files == {f for _, _, names in os.walk(os.path.join(scratch, "box_scores")) for f in names}
    assert log.count() == len(expected)


def test_only_partitions_with_changes_are_rewritten(spark, scratch):
    root = data_dir("sf0.001")
    loads.load_fact_table(spark, root, scratch, "box_scores")
    table = os.path.join(scratch, "box_scores")
    before = {day: set(os.listdir(os.path.join(table, day))) for day in os.listdir(table) if "=" in day}
    dates = {f"game_date={row.game_date}" for row in job.apply_stat_corrections(spark, root, scratch).collect()}
    changed = {day for day, files in before.items() if files != set(os.listdir(os.path.join(table, day)))}
    assert dates <= changed < set(before)


def test_a_date_that_loses_its_rows_becomes_empty(spark, scratch):
    first, second = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = spark.createDataFrame([("1", first), ("2", second)], "game_id string, game_date date")
    rows.write.partitionBy("game_date").parquet(f"{scratch}/t")
    moved = spark.createDataFrame([("1", second), ("2", second)], "game_id string, game_date date")
    replace_partitions(moved, f"{scratch}/t", [first, second])
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/t").collect())) == [("1", second), ("2", second)]
