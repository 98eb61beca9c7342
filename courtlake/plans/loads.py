"""Load jobs: daily update, season backfill, season rebuild, repair of
partially loaded games, and quarantine of rejected lines.

Each job reads the landed feeds under ``root`` and writes Parquet tables under
``warehouse``.  Fact tables are partitioned by ``game_date`` and appended
idempotently (a rerun adds nothing); dimensions are replaced whole.  A job is
one Spark plan per table over the whole date range, not a loop over dates.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators import audit, loading
from courtlake.plans.league import (
    BOX_SCORES,
    GAME_SUMMARY,
    PLAYER_INFO,
    SHOT_CHARTS,
    STANDINGS,
    TEAM_INFO,
    TEAM_SEASON,
    League,
)
from courtlake.plans.views import publish_views
from courtlake.sources.feeds import Feeds
from courtlake.sources.tables import append_new_games, append_rows, not_stored, read_table, replace_table, table_exists

ALL_SEASONS = "all_season_box_scores"
FACT_TABLES = [BOX_SCORES, GAME_SUMMARY, SHOT_CHARTS]
SEASON_START = dt.date(2025, 10, 21)
SEASON_END = dt.date(2026, 4, 12)


def dated(df: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows with ``start <= game_date <= end``; a side left out is open."""
    if start is not None:
        df = df.filter(F.col("game_date") >= F.lit(start))
    return df if end is None else df.filter(F.col("game_date") <= F.lit(end))


def fact_batches(feeds: Feeds, start: dt.date | None = None, end: dt.date | None = None) -> dict[str, DataFrame]:
    """The three fact loads restricted to ``start <= game_date <= end``; a side
    left out is open.

    The date filter is applied to the landed feeds first, so it reaches the
    Parquet scan; every feed row of a game carries the game's date, so this
    equals loading everything and filtering afterwards.  Final games are
    decided on the whole scoreboard, wherever the final poll landed.
    """
    scoreboard = feeds.scoreboard
    box = loading.load_box_scores(dated(feeds.box, start, end), scoreboard)
    summary = loading.load_game_summaries(dated(feeds.summary, start, end), scoreboard)
    team_info = loading.build_team_info(feeds.team_directory)
    shots = loading.load_shot_charts(
        dated(feeds.shots, start, end), loading.game_teams(box, team_info)
    )
    return {BOX_SCORES: box, GAME_SUMMARY: summary, SHOT_CHARTS: shots}


def new_shots(feeds: Feeds, path: str, start: dt.date | None = None, end: dt.date | None = None) -> tuple[DataFrame, bool]:
    """The shot load of ``fact_batches`` without the games that the table at ``path`` holds, and whether its rows are
    dealt by date. They are unless a game's rows carry several dates."""
    shots, lines = dated(feeds.shots, start, end), dated(feeds.box, start, end)
    dealt = loading.one_date_a_game(shots, lines.withColumnRenamed("gameId", "game_id"))
    box = loading.load_box_scores(lines, feeds.scoreboard)
    teams = loading.game_teams(box, loading.build_team_info(feeds.team_directory), *(["game_date"] if dealt else []))
    return loading.load_shot_charts(shots, not_stored(teams, path)), dealt


def _has_final(feeds: Feeds, start: dt.date, end: dt.date) -> bool:
    finals = dated(feeds.scoreboard, start, end).filter(F.col("gameStatus") == loading.FINAL)
    return not finals.isEmpty()


def _load_range(spark: SparkSession, root: str, warehouse: str, start: dt.date, end: dt.date):
    feeds = Feeds(spark, root)
    if not _has_final(feeds, start, end):
        return {name: [] for name in FACT_TABLES}
    out = {}
    for name, batch in fact_batches(feeds, start, end).items():
        path, dealt = os.path.join(warehouse, name), False
        if name == SHOT_CHARTS:
            batch, dealt = new_shots(feeds, path, start, end)
        out[name] = append_new_games(batch, path, stats_by=["game_date"], dealt=dealt)
    return out


def daily_update(
    spark: SparkSession, root: str, warehouse: str, game_date: dt.date | None = None
) -> DataFrame:
    """Load one date's final games (default: yesterday, UTC) into the fact
    tables, skipping games already stored.  Stops early when no game of the
    date is final.  Dimensions are left alone.

    Returns ``(table_name, rows_added, games_added)`` for the three tables.
    """
    if game_date is None:
        game_date = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    stats = _load_range(spark, root, warehouse, game_date, game_date)
    rows = []
    for name in FACT_TABLES:
        added = stats[name]
        rows.append(
            (name, sum(s["rows_added"] for s in added), sum(s["games_added"] for s in added))
        )
    return spark.createDataFrame(rows, "table_name string, rows_added long, games_added long")


def season_backfill(
    spark: SparkSession,
    root: str,
    warehouse: str,
    start: dt.date = SEASON_START,
    end: dt.date = SEASON_END,
) -> DataFrame:
    """Load every date of ``[start, end]`` in one job per table.

    Returns ``(table_name, game_date, rows_added, games_added)`` for every
    date that received rows; a rerun returns no rows.
    """
    stats = _load_range(spark, root, warehouse, start, end)
    rows = [
        (name, s["game_date"], s["rows_added"], s["games_added"])
        for name in FACT_TABLES
        for s in stats[name]
    ]
    return spark.createDataFrame(
        rows, "table_name string, game_date date, rows_added long, games_added long"
    )


def load_fact_table(
    spark: SparkSession,
    root: str,
    warehouse: str,
    table: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Append one fact table's new games, of all dates or of ``[start, end]`` (read with
    the declared feed schemas; games already stored are skipped; empty input
    writes nothing), and return the stored table."""
    feeds, path = Feeds(spark, root), os.path.join(warehouse, table)
    if table == SHOT_CHARTS:
        shots, dealt = new_shots(feeds, path, start, end)
        return _appended(shots, path, "game_date", dealt)
    return _appended(fact_batches(feeds, start, end)[table], path, "game_date")


def _appended(batch: DataFrame, path: str, partition_by: str, dealt: bool = False) -> DataFrame:
    """Append the batch's new games and return the stored table. A ``dealt`` batch has new games only."""
    spark = batch.sparkSession
    append_rows(batch if dealt else not_stored(batch, path), path, partition_by, dealt=dealt)
    if not table_exists(spark, path):
        return batch.limit(0)
    return read_table(spark, path, batch.schema).select(*batch.columns)


def load_all_seasons(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Append the new games of every season to the labelled player-game table, partitioned by
    season, and return it. A rerun adds nothing."""
    lines = League.from_feeds(spark, root).all_season_lines
    return _appended(lines, os.path.join(warehouse, ALL_SEASONS), "season")


def replace_dimension(spark: SparkSession, root: str, warehouse: str, table: str, season: str = loading.SEASON) -> DataFrame:
    """Replace one dimension or snapshot table and return what is stored.

    ``player_info`` is built from the stored box scores when the warehouse
    has them, else from the box scores derived from the feeds.  An empty
    input keeps the old table, except for standings, which are replaced even
    when empty.
    """
    feeds = Feeds(spark, root)
    path = os.path.join(warehouse, table)
    if table == PLAYER_INFO:
        box_path = os.path.join(warehouse, BOX_SCORES)
        box = (
            read_table(spark, box_path) if table_exists(spark, box_path)
            else loading.load_box_scores(feeds.box, feeds.scoreboard)
        )
        df = loading.build_player_info(box, feeds.bio)
    elif table == TEAM_INFO:
        df = loading.build_team_info(feeds.team_directory)
    elif table == TEAM_SEASON:
        df = loading.build_team_season(feeds.team_season, season)
    elif table == STANDINGS:
        df = loading.refresh_standings(feeds.standings, season)
    else:
        raise ValueError(f"not a dimension table: {table}")
    replace_table(df, path, keep_old_when_empty=table != STANDINGS)
    if not table_exists(spark, path):
        return df.limit(0)
    return read_table(spark, path).select(*df.columns)


def build_dimensions(spark: SparkSession, root: str, warehouse: str, season: str = loading.SEASON) -> dict[str, int]:
    """Replace player, team and team-season dimensions.  The player
    dimension is built from the stored box scores, so run it after the
    facts.  An empty input keeps the old table."""
    feeds = Feeds(spark, root)
    path = os.path.join(warehouse, BOX_SCORES)
    box = read_table(spark, path) if table_exists(spark, path) else fact_batches(feeds)[BOX_SCORES].limit(0)
    written = {}
    written[PLAYER_INFO] = replace_table(
        loading.build_player_info(box, feeds.bio), os.path.join(warehouse, PLAYER_INFO)
    )
    written[TEAM_INFO] = replace_table(
        loading.build_team_info(feeds.team_directory), os.path.join(warehouse, TEAM_INFO)
    )
    written[TEAM_SEASON] = replace_table(
        loading.build_team_season(feeds.team_season, season), os.path.join(warehouse, TEAM_SEASON)
    )
    return written


def refresh_standings_table(spark: SparkSession, root: str, warehouse: str, season: str = loading.SEASON) -> int:
    """Replace the standings snapshot; an empty feed still replaces it."""
    snapshot = loading.refresh_standings(Feeds(spark, root).standings, season)
    return replace_table(snapshot, os.path.join(warehouse, STANDINGS), keep_old_when_empty=False)


def season_rebuild(
    spark: SparkSession,
    root: str,
    warehouse: str,
    start: dt.date = SEASON_START,
    end: dt.date = SEASON_END,
    season: str = loading.SEASON,
) -> DataFrame:
    """Backfill the facts, replace the dimensions, then publish the views
    over the stored tables.  Returns each written table's row count."""
    season_backfill(spark, root, warehouse, start, end)
    build_dimensions(spark, root, warehouse, season)
    league = League.from_warehouse(spark, warehouse, root, season=season)
    publish_views(league, count_rows=False)
    tables = FACT_TABLES + [PLAYER_INFO, TEAM_INFO, TEAM_SEASON]
    counts = None
    for name in tables:
        path = os.path.join(warehouse, name)
        if not table_exists(spark, path):
            part = spark.createDataFrame([(name, 0)], "table_name string, row_count long")
        else:
            part = read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        counts = part if counts is None else counts.unionByName(part)
    return counts


def repair_partial_games(
    spark: SparkSession, root: str, warehouse: str
) -> DataFrame:
    """Append box lines of already stored games that per-game skipping lost
    (lines that landed after their game was first loaded).  Returns the lines
    appended."""
    feeds = Feeds(spark, root)
    return repair_from_feeds(feeds.box, feeds.scoreboard, warehouse)


def repair_from_feeds(box_feed: DataFrame, scoreboard: DataFrame, warehouse: str) -> DataFrame:
    """The repair of ``repair_partial_games`` over given feed frames."""
    spark = box_feed.sparkSession
    path = os.path.join(warehouse, BOX_SCORES)
    stored = read_table(spark, path)
    full = loading.load_box_scores(box_feed, scoreboard)
    # Checkpointing pins the missing lines before the append changes the
    # table they were computed against.
    missing = audit.missing_lines(full, stored).checkpoint(eager=True)
    append_new_games(missing, path, natural_key=["game_id", "player_id"])
    return missing


def quarantine_rejected_lines(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Write every rejected box line with its reason to the
    ``rejected_box_lines`` table (replaced whole) and return it."""
    feeds = Feeds(spark, root)
    rejected = audit.rejected_box_lines(feeds.box, feeds.scoreboard)
    path = os.path.join(warehouse, "rejected_box_lines")
    replace_table(rejected, path, keep_old_when_empty=False)
    return read_table(spark, path)
