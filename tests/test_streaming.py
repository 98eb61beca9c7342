"""Streaming ingestion equals the batch loaders however the feed is split
into files, batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtlake.operators import teams
from courtlake.plans.league import League
from courtlake.streaming.ingest import Ingest, ingest_stream, team_records_from_box
from courtlake.streaming.records import RecordTotals
from courtlake.sources.tables import append_rows, not_stored, read_table
from tests.conftest import data_dir
from tests.helpers import normalize

STATIC = ["team_directory"]


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def land(root: str, landing: str, part: int, parts: int, feeds=None) -> None:
    """Copy slice ``part`` of ``parts`` of every streamed feed (in seq order)
    into ``landing`` as a new file, plus the static tables."""
    os.makedirs(landing, exist_ok=True)
    for feed in feeds or ["scoreboard_feed", "box_score_feed", "game_summary_feed", "shot_feed"]:
        table = pq.read_table(os.path.join(root, f"{feed}.parquet")).sort_by("seq")
        n = table.num_rows
        lo, hi = n * part // parts, n * (part + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(landing, f"{feed}-{part:03d}.parquet"))
    for name in STATIC:
        target = os.path.join(landing, f"{name}.parquet")
        if not os.path.exists(target):
            pq.write_table(pq.read_table(os.path.join(root, f"{name}.parquet")), target)


def test_stream_restarts_equal_batch_load(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    warehouse = os.path.join(scratch, "warehouse")
    checkpoint = os.path.join(scratch, "checkpoint")
    parts = 3
    land(root, landing, 0, parts)
    Ingest(spark, landing, warehouse, checkpoint, max_files_per_trigger=1).run()
    for part in range(1, parts):
        land(root, landing, part, parts)
        # a restart of the same job from its checkpoint
        Ingest(spark, landing, warehouse, checkpoint, max_files_per_trigger=1).run()
    # running again with nothing new adds nothing
    Ingest(spark, landing, warehouse, checkpoint).run()
    batch = League.from_feeds(spark, root)
    stored = League.from_warehouse(spark, warehouse, root)
    assert rows(stored.box_scores) == rows(batch.box_scores)
    assert rows(stored.game_summary) == rows(batch.game_summary)
    assert rows(stored.shot_charts) == rows(batch.shot_charts)


def test_stream_team_records(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    warehouse = os.path.join(scratch, "warehouse")
    for part in range(2):
        land(root, landing, part, 2, ["scoreboard_feed", "box_score_feed"])
    job = Ingest(spark, landing, warehouse, os.path.join(scratch, "ck"), keep_team_records=True)
    job.run(["scoreboard_feed", "box_score_feed"])
    snapshot = read_table(spark, os.path.join(warehouse, "team_records"))
    batch = League.from_feeds(spark, root)
    want = team_records_from_box(batch.box_scores, batch.team_info)
    assert rows(snapshot.select(*want.columns)) == rows(want)


def test_team_records_follow_games_in_parts_and_read_no_others(spark, scratch):
    box = League.from_feeds(spark, data_dir("sf0.001")).box_scores.persist()
    team_info = League.from_feeds(spark, data_dir("sf0.001")).team_info
    dates = sorted(r[0] for r in box.select("game_date").distinct().collect())
    totals = RecordTotals(spark, scratch)
    assert totals.current() is None
    half = box.filter("player_id % 2 = 0")
    totals.update(half, dates)
    assert rows(teams.records_of(totals.current(), team_info)) == rows(teams.team_records(teams.team_game_results(half), team_info))
    whole = rows(teams.team_records(teams.team_game_results(box), team_info))
    for date in [*dates, dates[0]]:  # date by date, and one date twice
        totals.update(box.filter(F.col("game_date") == date), [date])
    assert rows(teams.records_of(totals.current(), team_info)) == whole

    # An update that stopped before it was complete doesn't count.
    stopped = read_table(spark, totals.changes).filter(F.col("game_date") == dates[0]).withColumn("update", F.lit("stopped"))
    append_rows(stopped, totals.changes)
    totals.update(box.filter(F.col("game_date") == dates[0]), dates[:1])
    assert rows(teams.records_of(totals.current(), team_info)) == whole
    box.unpersist()


def test_stored_keys_are_looked_up_on_the_given_dates_only(spark, scratch):
    box = League.from_feeds(spark, data_dir("sf0.001")).box_scores
    append_rows(box, scratch)
    date = box.agg(F.min("game_date")).first()[0]
    new = not_stored(box.filter(F.col("game_date") == date), scratch, ["game_id", "player_id"], [date])
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(game_date" in plan and str(date) in plan
    assert new.isEmpty()


def test_retried_landing_changes_nothing(spark, scratch):
    root = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    warehouse = os.path.join(scratch, "warehouse")
    checkpoint = os.path.join(scratch, "checkpoint")
    land(root, landing, 0, 2)
    land(root, landing, 1, 2)
    Ingest(spark, landing, warehouse, checkpoint).run()
    before = {name: rows(read_table(spark, os.path.join(warehouse, name)))
              for name in ("box_scores", "game_summary", "shot_charts")}
    # a retried delivery: the first slice lands again under a new file name
    for feed in ["scoreboard_feed", "box_score_feed", "game_summary_feed", "shot_feed"]:
        table = pq.read_table(os.path.join(landing, f"{feed}-000.parquet"))
        pq.write_table(table, os.path.join(landing, f"{feed}-retry.parquet"))
    Ingest(spark, landing, warehouse, checkpoint).run()
    after = {name: rows(read_table(spark, os.path.join(warehouse, name)))
             for name in ("box_scores", "game_summary", "shot_charts")}
    assert after == before


def test_late_final_under_another_date(spark, scratch):
    """The final poll of a game lands after its box lines, under the next day's date."""
    root, landing = data_dir("sf0.001"), os.path.join(scratch, "landing")
    land(root, landing, 0, 1)
    path = os.path.join(landing, "scoreboard_feed-000.parquet")
    polls = pq.read_table(path).to_pandas()
    game = polls[polls.gameStatus == 3].gameId.iloc[0]
    late = polls[(polls.gameId == game) & (polls.gameStatus == 3)].copy()
    late["game_date"] = late["game_date"] + dt.timedelta(days=1)
    schema = pq.read_schema(path)
    pq.write_table(pa.Table.from_pandas(polls[polls.gameStatus != 3], schema, preserve_index=False), path)
    folders = os.path.join(scratch, "warehouse"), os.path.join(scratch, "checkpoint")
    assert ingest_stream(spark, landing, *folders).collect() == []
    pq.write_table(pa.Table.from_pandas(late, schema, preserve_index=False), os.path.join(landing, "scoreboard_feed-001.parquet"))
    stored = ingest_stream(spark, landing, *folders)
    expected = League.from_feeds(spark, root).box_scores.filter(f"game_id = '{game}'")
    assert rows(stored) == rows(expected) and expected.count() > 0
