"""Load jobs: idempotence, equality with the batch loaders, audits."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from courtlake.operators import audit, loading
from courtlake.plans import landed, loads
from courtlake.plans.league import League
from courtlake.plans.views import publish_views
from courtlake.sources.feeds import Feeds
from courtlake.sources.tables import read_table
from tests.conftest import data_dir
from tests.helpers import normalize

ROOT = "sf0.001"


def rows(df):
    return normalize(tuple(r) for r in df.collect())


def test_daily_update_is_idempotent(spark, scratch):
    root = data_dir(ROOT)
    feeds = Feeds(spark, root)
    day = feeds.scoreboard.filter("gameStatus = 3").agg(F.min("game_date")).first()[0]
    first = {r.table_name: r for r in loads.daily_update(spark, root, scratch, day).collect()}
    assert first["box_scores"].rows_added > 0
    box = loading.load_box_scores(feeds.box, feeds.scoreboard).filter(F.col("game_date") == day)
    stored = read_table(spark, os.path.join(scratch, "box_scores")).select(*loading.BOX_COLUMNS)
    assert rows(stored) == rows(box)
    assert first["box_scores"].games_added == box.select("game_id").distinct().count()
    again = loads.daily_update(spark, root, scratch, day).collect()
    assert all(r.rows_added == 0 and r.games_added == 0 for r in again)
    assert not os.path.exists(os.path.join(scratch, "player_info"))


def test_daily_update_without_final_games_writes_nothing(spark, scratch):
    out = loads.daily_update(spark, data_dir(ROOT), scratch, dt.date(2020, 1, 1)).collect()
    assert sorted(r.table_name for r in out) == ["box_scores", "game_summary", "shot_charts"]
    assert all(r.rows_added == 0 for r in out)
    assert not os.path.exists(os.path.join(scratch, "box_scores"))


def test_backfill_equals_loaders_and_daily_runs(spark, scratch):
    root = data_dir(ROOT)
    lg = League.from_feeds(spark, root)
    report = loads.season_backfill(spark, root, os.path.join(scratch, "season"))
    stored = League.from_warehouse(spark, os.path.join(scratch, "season"), root)
    assert rows(stored.box_scores) == rows(lg.box_scores)
    assert rows(stored.game_summary) == rows(lg.game_summary)
    assert rows(stored.shot_charts) == rows(lg.shot_charts)
    per_table = {r.table_name: 0 for r in report.collect()}
    for r in report.collect():
        per_table[r.table_name] += r.rows_added
    assert per_table["box_scores"] == lg.box_scores.count()
    assert loads.season_backfill(spark, root, os.path.join(scratch, "season")).count() == 0
    # the same dates loaded one day at a time give the same tables
    dates = [r[0] for r in lg.box_scores.select("game_date").distinct().orderBy("game_date").limit(3).collect()]
    daily = os.path.join(scratch, "daily")
    for day in dates:
        loads.daily_update(spark, root, daily, day)
    ranged = os.path.join(scratch, "ranged")
    loads.season_backfill(spark, root, ranged, dates[0], dates[-1])
    for table in ("box_scores", "game_summary", "shot_charts"):
        a = read_table(spark, os.path.join(daily, table))
        b = read_table(spark, os.path.join(ranged, table)).select(*a.columns)
        assert rows(a) == rows(b)


def test_load_audit_accounts_for_every_line(spark):
    root = data_dir("odd")
    feeds = Feeds(spark, root)
    audited = audit.load_audit(feeds.box, feeds.scoreboard)
    for r in audited.collect():
        assert r.feed_rows == r.not_final_rows + r.bad_minutes_rows + r.duplicate_rows + r.loaded_rows
    loaded = loading.load_box_scores(feeds.box, feeds.scoreboard).groupBy("game_date").count()
    want = {r.game_date: r["count"] for r in loaded.collect()}
    got = {r.game_date: r.loaded_rows for r in audited.collect() if r.loaded_rows}
    assert got == want
    assert audited.agg(F.sum("feed_rows")).first()[0] == feeds.box.count()


def test_rejected_lines_match_audit(spark):
    root = data_dir("odd")
    feeds = Feeds(spark, root)
    rejected = audit.rejected_box_lines(feeds.box, feeds.scoreboard)
    audited = {r.game_date: r for r in audit.load_audit(feeds.box, feeds.scoreboard).collect()}
    counts = rejected.groupBy("game_date", "reason").count().collect()
    column = {"not_final": "not_final_rows", "bad_minutes": "bad_minutes_rows", "duplicate": "duplicate_rows"}
    for r in counts:
        assert audited[r.game_date][column[r.reason]] == r["count"]
    total = sum(r["count"] for r in counts)
    assert total + loading.load_box_scores(feeds.box, feeds.scoreboard).count() == feeds.box.count()


def test_repair_completes_partial_games(spark, scratch):
    root = data_dir("sf0.01")
    feeds = Feeds(spark, root)
    cutoff = feeds.box.agg(F.percentile_approx(F.col("landed_at").cast("long"), 0.5)).first()[0]
    early = feeds.box.filter(F.col("landed_at").cast("long") < cutoff)
    stored = loading.load_box_scores(early, feeds.scoreboard)
    full = loading.load_box_scores(feeds.box, feeds.scoreboard)
    missing = audit.missing_lines(full, stored)
    repaired = stored.unionByName(missing)
    games = stored.select("game_id").distinct()
    assert rows(repaired) == rows(full.join(games, "game_id", "left_semi").select(*full.columns))


def test_repair_job_appends_missing_lines(spark, scratch):
    root = data_dir(ROOT)
    loads.season_backfill(spark, root, scratch)
    path = os.path.join(scratch, "box_scores")
    before = read_table(spark, path).count()
    added = loads.repair_partial_games(spark, root, scratch)
    assert added.count() == 0
    assert read_table(spark, path).count() == before


def test_publish_views_counts(spark):
    lg = League.from_feeds(spark, data_dir(ROOT))
    out = {r.view_name: r.row_count for r in publish_views(lg).collect()}
    assert len(out) == 14
    assert out["team_records"] == spark.table("team_records").count() == lg.team_records.count()
    assert out["player_averages"] == lg.player_averages.count()


def test_rebuild_counts_tables(spark, scratch):
    root = data_dir(ROOT)
    out = {r.table_name: r.row_count for r in loads.season_rebuild(spark, root, scratch).collect()}
    lg = League.from_feeds(spark, root)
    assert out["box_scores"] == lg.box_scores.count()
    assert out["player_info"] == lg.player_info.count()
    assert out["team_info"] == lg.team_info.count()
    assert out["team_advanced_season"] == lg.team_season.count()
    assert spark.table("team_records").count() == lg.team_records.count()


def test_daily_update_defaults_to_yesterday(spark, scratch):
    # the test data ends in 2026, so yesterday has no final games
    out = loads.daily_update(spark, data_dir(ROOT), scratch).collect()
    assert len(out) == 3 and all(r.rows_added == 0 and r.games_added == 0 for r in out)
    assert not os.path.exists(os.path.join(scratch, "box_scores"))


def test_loads_take_every_date(spark, scratch):
    """A game a year before the season is stored like any other."""
    root = data_dir("sf0.001")
    for name in os.listdir(root):
        os.symlink(os.path.join(root, name), os.path.join(scratch, name))
    game = None
    for feed, key in (("scoreboard_feed", "gameId"), ("box_score_feed", "gameId"), ("game_summary_feed", "gameId"), ("shot_feed", "game_id")):
        rows = pq.read_table(os.path.join(root, f"{feed}.parquet"))
        table = rows.to_pandas()
        game = game or table[table.gameStatus == 3].gameId.iloc[0]
        table.loc[table[key] == game, "game_date"] = dt.date(2024, 11, 1)
        os.unlink(os.path.join(scratch, f"{feed}.parquet"))
        pq.write_table(pa.Table.from_pandas(table, rows.schema, preserve_index=False), os.path.join(scratch, f"{feed}.parquet"))
    for load in (landed.load_box_scores, landed.load_game_summaries, landed.load_shot_charts):
        assert load(spark, scratch).filter("game_date = date'2024-11-01'").count() > 0
