"""Every job and report as a function of ``(spark, root)``.

``root`` is a landing folder holding one ``<feed>.parquet`` dataset per feed.
Reports derive the cleaned tables from the feeds on the fly; write jobs store
their tables in a fresh folder under the session's ``spark.checkpoint.dir``
(a shared folder on a cluster) and return what they report.

Parameters a dashboard user would pick (a player, a pair of teams) default to
"every one", so each function runs over the whole tables.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators import audit, loading, percentiles, reports
from courtlake.plans import corrections, loads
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
from courtlake.plans.season_summaries import SeasonSummaries
from courtlake.plans.stored_views import StoredViews
from courtlake.plans.views import publish_views as publish
from courtlake.sources.feeds import Feeds
from courtlake.sources.tables import append_new_games, table_exists

# Default date of a single-day load: the season's showcase day.
SHOWCASE_DAY = dt.date(2025, 12, 25)
# Default landing cutoff separating "first load" from "late lines".
REPAIR_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one job run under ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
    return os.path.join(base, "courtlake-runs", f"{job}-{uuid.uuid4().hex}")


def _league(spark: SparkSession, root: str) -> League:
    return League.from_feeds(spark, root)


# -- loads -------------------------------------------------------------------

def completed_games(spark: SparkSession, root: str) -> DataFrame:
    """Final games per requested date with the tip-off text of their first final poll."""
    return _league(spark, root).completed_games


def game_teams(spark: SparkSession, root: str) -> DataFrame:
    """League teams of each loaded game with their team ids (these decide whose shots load)."""
    return _league(spark, root).game_teams


def load_box_scores(spark: SparkSession, root: str) -> DataFrame:
    """Write the box_scores table (partitioned by date, new games only) and
    return it."""
    folder = run_folder(spark, "load_box_scores")
    return loads.load_fact_table(spark, root, folder, BOX_SCORES)


def load_all_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Write the player lines of every season, labelled with season, competition and stage, and return them."""
    return loads.load_all_seasons(spark, root, run_folder(spark, "load_all_seasons"))


def load_game_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Write the game_summary table (per-team measures of final games, new games only) and return it."""
    folder = run_folder(spark, "load_game_summaries")
    return loads.load_fact_table(spark, root, folder, GAME_SUMMARY)


def load_game_summaries_extended(spark: SparkSession, root: str) -> DataFrame:
    """Team game summaries with game-level lead changes, ties and attendance and the team's remaining timeouts."""
    return _league(spark, root).game_summary_extended


def load_shot_charts(spark: SparkSession, root: str) -> DataFrame:
    """Write the shot_charts table (league teams' shots in loaded games, deduplicated by spot and clock) and return it."""
    folder = run_folder(spark, "load_shot_charts")
    return loads.load_fact_table(spark, root, folder, SHOT_CHARTS)


def build_player_info(spark: SparkSession, root: str) -> DataFrame:
    """Replace the player dimension (latest bio per player seen in box scores, with a headshot link) and return it."""
    return loads.replace_dimension(spark, root, run_folder(spark, "build_player_info"), PLAYER_INFO)


def build_team_info(spark: SparkSession, root: str) -> DataFrame:
    """Replace the team dimension (directory plus logo link) and return it."""
    return loads.replace_dimension(spark, root, run_folder(spark, "build_team_info"), TEAM_INFO)


def build_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Replace the team season ratings table, labelled with the season, and return it."""
    return loads.replace_dimension(spark, root, run_folder(spark, "build_team_season"), TEAM_SEASON)


def refresh_standings(spark: SparkSession, root: str) -> DataFrame:
    """Replace the standings snapshot (listed columns that exist, lower-cased, plus the season) and return it."""
    return loads.replace_dimension(spark, root, run_folder(spark, "refresh_standings"), STANDINGS)


def daily_update(spark: SparkSession, root: str) -> DataFrame:
    """Load the showcase day's final games into fresh fact tables and report rows and games added per table."""
    return loads.daily_update(spark, root, run_folder(spark, "daily_update"), SHOWCASE_DAY)


def season_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole season window into fresh fact tables and report rows and games added per table and date."""
    return loads.season_backfill(spark, root, run_folder(spark, "season_backfill"))


def season_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, replace the dimensions, publish the views, and report each written table's row count."""
    return loads.season_rebuild(spark, root, run_folder(spark, "season_rebuild"))


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the fourteen views for SQL use and report each view's row count."""
    return publish(_league(spark, root))


def store_views(spark: SparkSession, root: str, day: dt.date = SHOWCASE_DAY) -> DataFrame:
    """Load the games up to ``day`` and store the fourteen views by name, then load the rest and refresh them.

    Returns each view's row count after both loads, as new sessions see it.
    """
    folder = run_folder(spark, "store_views")
    warehouse = os.path.join(folder, "warehouse")
    database = "courtlake_" + folder.rpartition("-")[2]
    stored = StoredViews(spark, warehouse, os.path.join(folder, "views"), database)
    counts = []
    for start, end in ((None, day), (day + dt.timedelta(days=1), None)):
        for table in loads.FACT_TABLES:
            loads.load_fact_table(spark, root, warehouse, table, start, end)
        loads.build_dimensions(spark, root, warehouse)
        stored.refresh()
        counts.append(stored.row_counts())
    rows = [(name, first, counts[1][name]) for name, first in counts[0].items()]
    return spark.createDataFrame(rows, "view_name string, rows_first long, rows_final long")


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed date: feed lines split into not final, bad minutes, repeated and loaded."""
    feeds = Feeds(spark, root)
    return audit.load_audit(feeds.box, feeds.scoreboard)


def rejected_box_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of rejected box lines and return it."""
    return loads.quarantine_rejected_lines(spark, root, run_folder(spark, "rejected_box_lines"))


def apply_stat_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Load the box scores as first sent, then replace and log every line that the provider corrected since."""
    folder = run_folder(spark, "apply_stat_corrections")
    loads.load_fact_table(spark, root, folder, BOX_SCORES)
    return corrections.apply_stat_corrections(spark, root, folder)


def refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Final games' teams whose box score, game summary or shot chart never landed."""
    feeds = Feeds(spark, root)
    return audit.refetch_list(feeds.scoreboard, feeds.box, feeds.summary, feeds.shots, feeds.team_directory)


def reconcile_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every team's game whose box lines and shot chart disagree, with the part that dropped lines explain."""
    return _league(spark, root).reconcile_scoring


def repair_partial_games(spark: SparkSession, root: str, cutoff: dt.datetime = REPAIR_CUTOFF) -> DataFrame:
    """Store the box lines a load run at ``cutoff`` would have stored, then
    append the lines of those games that landed later, and return them."""
    feeds = Feeds(spark, root)
    folder = run_folder(spark, "repair_partial_games")
    early = feeds.box.filter(F.col("landed_at") < F.lit(cutoff))
    append_new_games(
        loading.load_box_scores(early, feeds.scoreboard), os.path.join(folder, BOX_SCORES)
    )
    if not table_exists(spark, os.path.join(folder, BOX_SCORES)):
        return loading.load_box_scores(feeds.box, feeds.scoreboard).limit(0)
    return loads.repair_from_feeds(feeds.box, feeds.scoreboard, folder)


# -- player views ----------------------------------------------------------

def player_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-game averages of every player stint with bio and team attributes."""
    return _league(spark, root).player_averages


def player_advanced_stats(spark: SparkSession, root: str) -> DataFrame:
    """Shooting, usage, rating and value estimates per player stint."""
    return _league(spark, root).player_advanced_stats


def player_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, variance and coefficient of variation per stint with at least ten games."""
    return _league(spark, root).player_consistency()


def player_season_highs(spark: SparkSession, root: str) -> DataFrame:
    """Single-game highs of every player stint."""
    return _league(spark, root).player_season_highs


def player_vs_opponent(spark: SparkSession, root: str) -> DataFrame:
    """Games and average line of every stint against each opponent."""
    return _league(spark, root).player_vs_opponent


def player_rolling_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 5, 10 and 15 game means of points, rebounds and assists at every player game."""
    return _league(spark, root).player_rolling_averages


def player_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Efficiency ratios per stint from the rounded season averages alone."""
    return _league(spark, root).player_efficiency


def player_careers(spark: SparkSession, root: str) -> DataFrame:
    """Every player's regular seasons, one row each, and a career row over all of them."""
    return _league(spark, root).player_careers


def player_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary of every player's seasons, and return percentiles per season and career from the stored ones."""
    store = SeasonSummaries(spark, run_folder(spark, "player_percentiles"))
    store.add(_league(spark, root).all_season_lines)
    return percentiles.player_percentiles(store.read())


def player_projections(spark: SparkSession, root: str) -> DataFrame:
    """Expected points, rebounds and assists for every player's game, from earlier games only."""
    return _league(spark, root).player_projections


def player_absences(spark: SparkSession, root: str) -> DataFrame:
    """Every league team's record and margin with and without each of its players."""
    return _league(spark, root).player_absences


# -- team and shot views -----------------------------------------------------

def team_game_results(spark: SparkSession, root: str) -> DataFrame:
    """Team box totals of every game paired with the opponent's score and the result."""
    return _league(spark, root).team_game_results


def league_team_game_results(spark: SparkSession, root: str) -> DataFrame:
    """Team game results of games between two league teams."""
    return _league(spark, root).league_team_game_results


def team_records(spark: SparkSession, root: str) -> DataFrame:
    """Season record, per-game averages and pooled shooting of every team."""
    return _league(spark, root).team_records


def team_monthly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each team's record and averages per calendar month."""
    return _league(spark, root).team_monthly_stats


def home_road_records(spark: SparkSession, root: str) -> DataFrame:
    """Each team's wins and losses at home and on the road."""
    lg = _league(spark, root)
    from courtlake.operators import teams as team_views

    return team_views.home_road_records(
        lg.team_game_results, team_views.game_sides(lg.feeds.scoreboard), lg.team_info
    )


def team_vs_team(spark: SparkSession, root: str) -> DataFrame:
    """Record and scoring of every ordered pair of teams that met."""
    return _league(spark, root).team_vs_team


def team_advanced_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-team means of the game summary measures."""
    return _league(spark, root).team_advanced_stats


def team_attendance_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-team means of the extended game summaries, including attendance."""
    return _league(spark, root).team_attendance_stats


def team_shot_zones(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, makes, accuracy and distance per team, zone, area, range and shot type."""
    return _league(spark, root).team_shot_zones


def team_shot_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of each team's attempts in the six main zones, with totals and accuracy."""
    return _league(spark, root).team_shot_distribution


def game_shot_zones(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, makes and accuracy per game, team, zone, area, range and shot type."""
    return _league(spark, root).game_shot_zones


def shot_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each shot's chance to go in, learned from other games, and the points to expect from it."""
    return _league(spark, root).shot_quality


def shot_density_map(spark: SparkSession, root: str) -> DataFrame:
    """Each player's shots and makes per square of the court at five zoom levels, beside all players' ones."""
    return _league(spark, root).shot_density_map


def match_previews(spark: SparkSession, root: str) -> DataFrame:
    """Both league teams' record, form, rest and earlier meetings before each game."""
    return _league(spark, root).match_previews


def opponent_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    """League teams rated by scoring margin, corrected for how strong their opponents were."""
    return _league(spark, root).opponent_adjusted_ratings


def strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every league team's strength rating before and after each game."""
    return _league(spark, root).strength_ratings


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The five players with the most similar averages for every league player."""
    return _league(spark, root).similar_players


# -- player reports ------------------------------------------------------------

def primary_player_averages(spark: SparkSession, root: str) -> DataFrame:
    """One averages row per league player name: the stint with the most games."""
    return _league(spark, root).primary_player_averages


def primary_player_advanced(spark: SparkSession, root: str) -> DataFrame:
    """One advanced-metrics row per league player name: the stint with the most games."""
    return _league(spark, root).primary_player_advanced


def primary_player_consistency(spark: SparkSession, root: str) -> DataFrame:
    """One spread row per league player name: the qualifying stint with the most games."""
    return _league(spark, root).primary_player_consistency


def primary_player_highs(spark: SparkSession, root: str) -> DataFrame:
    """One season-highs row per league player name: the stint with the highest scoring game."""
    return _league(spark, root).primary_player_highs


def stat_leaders(spark: SparkSession, root: str) -> DataFrame:
    """League leader in points, rebounds, assists, steals and blocks among players with 58+ games."""
    return reports.stat_leaders(_league(spark, root).primary_player_averages)


def leaderboards(spark: SparkSession, root: str) -> DataFrame:
    """Top five per stat among players with 58+ games."""
    return reports.leaderboards(_league(spark, root).primary_player_averages)


def player_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted league player names for a picker."""
    return reports.player_options(_league(spark, root).primary_player_averages)


def player_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per league player: bio, averages, shooting, advanced metrics, highs and spread."""
    lg = _league(spark, root)
    return reports.player_profile(
        lg.primary_player_averages, lg.primary_player_advanced, lg.primary_player_highs,
        lg.primary_player_consistency,
    )


def top_scorers(primary_averages: DataFrame, n: int = 4) -> list[str]:
    """Names of the ``n`` highest-scoring players (the default selection of a
    comparison page)."""
    top = (
        primary_averages.filter(F.col("player_name").isNotNull() & F.col("pts").isNotNull())
        .orderBy(F.col("pts").desc(), F.col("games_played").desc(), F.col("player_name"))
        .select("player_name")
        .limit(n)
    )
    return [r["player_name"] for r in top.collect()]


def compare_players(spark: SparkSession, root: str) -> DataFrame:
    """Side-by-side lines of the four top scorers (the default selection of a comparison page)."""
    lg = _league(spark, root)
    names = top_scorers(lg.primary_player_averages)
    return reports.compare_players(
        lg.primary_player_averages, lg.primary_player_advanced, lg.primary_player_consistency,
        names,
    )


def player_stat_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Long form of five averages per league player, for a radar chart."""
    return reports.player_stat_vectors(_league(spark, root).primary_player_averages)


def player_game_log(spark: SparkSession, root: str) -> DataFrame:
    """Every player's games with the opponent, newest first, numbered and paged by ten."""
    lg = _league(spark, root)
    return reports.player_game_log(lg.box_scores, lg.team_game_results)


def scoring_trend(spark: SparkSession, root: str) -> DataFrame:
    """Points and trailing point means of league stints, oldest first."""
    lg = _league(spark, root)
    return reports.scoring_trend(lg.player_rolling_averages, lg.team_info)


def opponent_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every player's averages against each league opponent, best scoring first."""
    lg = _league(spark, root)
    return reports.opponent_splits(lg.player_vs_opponent, lg.team_info)


def player_shots(spark: SparkSession, root: str) -> DataFrame:
    """Every player's shot positions and outcomes for a shot chart, by date."""
    return reports.player_shots(_league(spark, root).shot_charts)


def shot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, makes, misses and percentage of every player's shots."""
    return reports.shot_summary(_league(spark, root).shot_charts)


def zone_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per player and zone: attempts, makes, accuracy, short label and bar width."""
    return reports.zone_breakdown(_league(spark, root).shot_charts)


def shot_facets(spark: SparkSession, root: str) -> DataFrame:
    """The months and zones each player's shot chart can be filtered on."""
    return reports.shot_facets(_league(spark, root).shot_charts)


# -- league and team reports ---------------------------------------------------

def conference_standings(spark: SparkSession, root: str) -> DataFrame:
    """Standings by conference and seed with wins and losses parsed from the record."""
    return reports.conference_standings(_league(spark, root).standings)


def standings_history(spark: SparkSession, root: str) -> DataFrame:
    """Conference standings after every game date, worked out from results."""
    return _league(spark, root).standings_history


def season_forecast(spark: SparkSession, root: str, day: dt.date = SHOWCASE_DAY) -> DataFrame:
    """Every team's expected wins and chances in the final table, as seen on ``day``."""
    return _league(spark, root).season_forecast(day)


def team_options(spark: SparkSession, root: str) -> DataFrame:
    """Sorted league team names for a picker."""
    lg = _league(spark, root)
    return reports.team_options(lg.team_records, lg.team_info)


def team_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per league team: record, scoring, summary averages and ratings."""
    lg = _league(spark, root)
    return reports.team_profile(lg.team_records, lg.team_advanced_stats, lg.team_season, lg.team_info)


def team_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Every league team's month-by-month record and scoring, in month order."""
    lg = _league(spark, root)
    return reports.team_monthly_report(lg.team_monthly_stats, lg.team_info)


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """A's record against B for every pair of league teams that met."""
    lg = _league(spark, root)
    return reports.head_to_head(lg.team_vs_team, lg.team_info)


def compare_teams(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen season stats side by side for every pair of league teams that met."""
    lg = _league(spark, root)
    return reports.compare_teams(lg.team_records, lg.team_info, lg.league_matchups)


def compare_team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Eight season ratings side by side for every pair of league teams that met."""
    lg = _league(spark, root)
    return reports.compare_team_ratings(lg.team_season, lg.team_records, lg.team_info, lg.league_matchups)


def matchup_games(spark: SparkSession, root: str) -> DataFrame:
    """Games between every pair of league teams, newest first within each pair."""
    lg = _league(spark, root)
    return reports.matchup_games(lg.team_game_results, lg.team_info)


# -- streaming ---------------------------------------------------------------

def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream everything landed into fresh fact tables and return the stored box scores."""
    from courtlake.streaming.ingest import ingest_stream as run

    folder = run_folder(spark, "ingest_stream")
    return run(spark, root, os.path.join(folder, "warehouse"), os.path.join(folder, "checkpoints"))


def stream_team_records(spark: SparkSession, root: str) -> DataFrame:
    """Stream box lines into fresh tables, keeping a team records snapshot current, and return it."""
    from courtlake.streaming.ingest import stream_team_records as run

    folder = run_folder(spark, "stream_team_records")
    return run(spark, root, os.path.join(folder, "warehouse"), os.path.join(folder, "checkpoints"))
