"""Physical plans: no Python UDFs, no cartesian or nested-loop joins, and
filters reach the Parquet scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import inspect
import re

import pytest

from courtlake.plans import landed, loads
from courtlake.sources.feeds import Feeds
from tests.conftest import data_dir

READ_ONLY = [
    name for name, fn in inspect.getmembers(landed, inspect.isfunction)
    if fn.__module__ == landed.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and name not in {
        "daily_update", "season_backfill", "season_rebuild", "publish_views",
        "ingest_stream", "stream_team_records", "store_views",
    }
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]
# Solving equations, carrying ratings through games and measuring distances take vectorized Python, on added-up rows.
VECTORIZED = {
    "opponent_adjusted_ratings": {"FlatMapGroupsInPandas"},
    "strength_ratings": {"MapInPandas"},
    "similar_players": {"ArrowEvalPython"},
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_slow_operators(spark, name):
    df = getattr(landed, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    for op in set(FORBIDDEN) - VECTORIZED.get(name, set()):
        assert op not in text, f"{name} plans {op}"


def test_date_restricted_load_pushes_the_date_into_scans(spark):
    feeds = Feeds(spark, data_dir("sf0.001"))
    day = dt.date(2025, 12, 25)
    batches = loads.fact_batches(feeds, day, day)
    for name, df in batches.items():
        text = plan_text(df)
        assert "PushedFilters: [IsNotNull(game_date), GreaterThanOrEqual(game_date," in text, name


def scanned(df, column: str) -> list[set[str]]:
    """The columns of every scan that reads ``column``."""
    schemas = [line.partition("struct<")[2].rstrip(">").split(",") for line in plan_text(df).splitlines() if line.startswith("ReadSchema:")]
    found = [{field.split(":")[0] for field in schema} for schema in schemas]
    return [columns for columns in found if column in columns]


def test_scans_read_only_needed_columns(spark):
    league = landed._league(spark, data_dir("sf0.001"))
    line = {"seq", "gameId", "personId", "teamTricode", "minutes"}
    assert scanned(league.game_teams, "minutes") == [line]
    shot = {"seq", "game_id", "team_id", "player_id", "period", "minutes_remaining", "seconds_remaining", "loc_x", "loc_y"}
    assert scanned(league.team_shot_distribution, "loc_x") == [shot | {"shot_zone_basic", "shot_made_flag"}]
    counts = {"points", "reboundsTotal", "assists", "steals", "blocks", "fieldGoalsMade", "threePointersMade", "freeThrowsMade"}
    assert scanned(league.player_season_highs, "minutes") == [line | counts | {"firstName", "familyName"}]


@pytest.mark.parametrize("name", ["team_records", "player_advanced_stats", "team_profile", "compare_team_ratings"])
def test_no_broadcast_is_forced(spark, name):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(getattr(landed, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(setting, before)


def shuffles(spark, build, column: str) -> list[str]:
    """How the rows that hold ``column`` are shuffled, where no table is small enough to broadcast."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        lines = plan_text(build()).splitlines()
    finally:
        spark.conf.set(setting, before)
    exchanges = [i for i, line in enumerate(lines) if re.match(r"\(\d+\) Exchange", line)]
    return [re.sub(r"#\d+L?|, \d+\)|, ENSURE.*", "", lines[i + 2]) for i in exchanges if f"{column}#" in lines[i + 1]]


def test_shots_are_shuffled_once_to_load(spark):
    league = landed._league(spark, data_dir("sf0.001"))
    assert shuffles(spark, lambda: league.shot_charts, "loc_x") == ["Arguments: hashpartitioning(game_id"]


def test_shot_quality_shuffles_no_shots_by_kind(spark):
    league = landed._league(spark, data_dir("sf0.001"))
    assert set(shuffles(spark, lambda: league.shot_quality, "loc_x")) == {"Arguments: hashpartitioning(game_id"}
