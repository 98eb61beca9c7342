"""Cleaning and conforming of landed feeds into the stored tables.

Every function is ``DataFrame -> DataFrame``; only ``courtlake.plans`` writes.
Landing is at-least-once: a retried file repeats rows (same ``seq``) and a
re-sent record comes back under a larger ``seq``, so each loader keeps the
smallest ``seq`` per natural key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.functions import full_name, minutes_played
from courtlake.operators.dedupe import keep_first, keep_last

FINAL = 3

HEADSHOT_PREFIX = "https://img.example.invalid/headshots/"
LOGO_PREFIX = "https://img.example.invalid/logos/"
SEASON = "2025-26"

BOX_COLUMNS = [
    "game_date", "game_id", "team", "player_id", "player_name", "min",
    "pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg_pct",
    "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
]

SUMMARY_RENAMES = {
    "pointsInThePaint": "pts_paint",
    "pointsSecondChance": "pts_second_chance",
    "pointsFromTurnovers": "pts_off_turnovers",
    "pointsFastBreak": "pts_fast_break",
    "biggestLead": "largest_lead",
    "biggestScoringRun": "biggest_scoring_run",
    "leadChanges": "lead_changes",
    "timesTied": "times_tied",
    "benchPoints": "bench_points",
    "turnoversTeam": "turnovers_team",
    "turnoversTotal": "turnovers_total",
    "reboundsTeam": "rebounds_team",
}

SHOT_COLUMNS = [
    "game_id", "game_date", "player_id", "player_name", "team_id", "team_name",
    "period", "minutes_remaining", "seconds_remaining", "event_type", "action_type",
    "shot_type", "shot_zone_basic", "shot_zone_area", "shot_zone_range",
    "shot_distance", "loc_x", "loc_y", "shot_made", "team",
]
SHOT_KEY = [
    "game_id", "player_id", "loc_x", "loc_y", "period", "minutes_remaining", "seconds_remaining",
]

# Standings columns kept, in output order; names are matched with exact case.
STANDINGS_COLUMNS = [
    "TeamID", "TeamCity", "TeamName", "TeamSlug", "Conference", "ConferenceRecord",
    "PlayoffRank", "ClinchIndicator", "Division", "DivisionRecord", "DivisionRank",
    "WinPCT", "LeagueRank", "Record", "Home", "Road", "L10", "Last10Home", "Last10Road",
    "OT", "ThreePTSOrLess", "TenPTSOrMore", "LongHomeStreak", "LongRoadStreak",
    "LongWinStreak", "LongLossStreak", "CurrentHomeStreak", "CurrentRoadStreak",
    "CurrentStreak", "ConferenceGamesBack", "DivisionGamesBack", "ClinchedConferenceTitle",
    "ClinchedDivisionTitle", "ClinchedPlayoffBirth", "EliminatedConference", "Points",
    "OppPoints", "DiffPoints",
]


# -- scoreboard ------------------------------------------------------------

def final_game_ids(scoreboard: DataFrame) -> DataFrame:
    """Distinct ``game_id`` of games with at least one final (status 3) poll."""
    return (
        scoreboard.filter(F.col("gameStatus") == FINAL)
        .select(F.col("gameId").alias("game_id"))
        .distinct()
    )


def completed_games(scoreboard: DataFrame) -> DataFrame:
    """Final games per requested date, with the tip-off text of the first
    final poll (smallest ``seq``)."""
    finals = scoreboard.filter(F.col("gameStatus") == FINAL)
    return finals.groupBy("game_date", F.col("gameId").alias("game_id")).agg(
        F.min(F.struct("seq", "gameEt"))["gameEt"].alias("game_date_est")
    )


def only_final(df: DataFrame, scoreboard: DataFrame, id_col: str = "gameId") -> DataFrame:
    """Rows of ``df`` whose game has a final scoreboard poll (a semi-join).

    The final game ids are made distinct first: the aggregated side is small
    and measured at runtime, so adaptive execution broadcasts it instead of
    shuffling the fact rows by game."""
    finals = final_game_ids(scoreboard).withColumnRenamed("game_id", id_col)
    return df.join(finals, id_col, "left_semi")


def new_games_only(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose ``game_id`` is not in ``stored`` (an anti-join
    on the distinct stored ids)."""
    return batch.join(stored.select("game_id").distinct(), "game_id", "left_anti")


def new_keys_only(batch: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose natural ``key`` is not in ``stored``."""
    return batch.join(stored.select(*key).distinct(), key, "left_anti")


# -- box scores ------------------------------------------------------------

def conform_box_lines(box_feed: DataFrame) -> DataFrame:
    """Rename box feed columns to the stored names and parse minutes; keeps
    ``seq`` for deduplication."""
    return box_feed.select(
        "seq",
        "game_date",
        F.col("gameId").alias("game_id"),
        F.col("teamTricode").alias("team"),
        F.col("personId").alias("player_id"),
        full_name("firstName", "familyName").alias("player_name"),
        minutes_played("minutes").alias("min"),
        F.col("points").alias("pts"),
        F.col("reboundsTotal").alias("reb"),
        F.col("assists").alias("ast"),
        F.col("steals").alias("stl"),
        F.col("blocks").alias("blk"),
        F.col("turnovers").alias("tov"),
        F.col("fieldGoalsMade").alias("fgm"),
        F.col("fieldGoalsAttempted").alias("fga"),
        F.col("fieldGoalsPercentage").alias("fg_pct"),
        F.col("threePointersMade").alias("fg3m"),
        F.col("threePointersAttempted").alias("fg3a"),
        F.col("threePointersPercentage").alias("fg3_pct"),
        F.col("freeThrowsMade").alias("ftm"),
        F.col("freeThrowsAttempted").alias("fta"),
        F.col("freeThrowsPercentage").alias("ft_pct"),
    )


def played(lines: DataFrame) -> DataFrame:
    """Lines with readable, positive minutes."""
    return lines.filter(F.col("min") > 0)


def load_box_scores(box_feed: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """Cleaned player-game lines of final games: readable positive minutes,
    one row per ``(game_id, player_id)`` (the smallest ``seq``)."""
    lines = played(conform_box_lines(only_final(box_feed, scoreboard)))
    return keep_first(lines, ["game_id", "player_id"]).select(*BOX_COLUMNS)


def classify_box_lines(box_feed: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """Every landed box line with its load outcome, before deduplication.

    Adds ``is_final`` and ``min``; ``stage`` is ``not_final``, ``bad_minutes``
    or ``candidate`` (a line the dedupe step will look at).
    """
    finals = final_game_ids(scoreboard).select(
        F.col("game_id").alias("gameId"), F.lit(True).alias("is_final")
    )
    flagged = box_feed.join(finals, "gameId", "left").withColumn(
        "min", minutes_played("minutes")
    )
    stage = (
        F.when(F.col("is_final").isNull(), F.lit("not_final"))
        .when(F.coalesce(F.col("min") > 0, F.lit(False)), F.lit("candidate"))
        .otherwise(F.lit("bad_minutes"))
    )
    return flagged.withColumn("stage", stage)


# -- game summaries --------------------------------------------------------

def load_game_summaries(summary_feed: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """Per-team summary measures of final games, one row per ``(game_id, team)``."""
    rows = only_final(summary_feed, scoreboard).select(
        "seq",
        F.col("gameId").alias("game_id"),
        "game_date",
        F.col("teamTricode").alias("team"),
        *[F.col(src).alias(dst) for src, dst in SUMMARY_RENAMES.items()],
    )
    first = keep_first(rows, ["game_id", "team"])
    return first.select("game_id", "game_date", "team", *SUMMARY_RENAMES.values())


def load_game_summaries_extended(
    summaries: DataFrame, game_info: DataFrame, line_score: DataFrame
) -> DataFrame:
    """Team summaries with game-level lead changes, ties and attendance (first
    game-info row per game) and the team's remaining timeouts (first line-score
    row per game and team code)."""
    info = keep_first(
        game_info.select("game_id", "seq", "lead_changes", "times_tied", "attendance"),
        ["game_id"],
    ).drop("seq")
    timeouts = keep_first(
        line_score.select(
            "game_id",
            F.col("team_abbreviation").alias("team"),
            "seq",
            F.col("team_timeouts_remaining").alias("timeouts_remaining"),
        ),
        ["game_id", "team"],
    ).drop("seq")
    base = summaries.select(
        "game_id", "game_date", "team", "pts_paint", "pts_second_chance",
        "pts_off_turnovers", "pts_fast_break", "largest_lead",
    )
    return (
        base.join(info, "game_id", "left")
        .join(timeouts, ["game_id", "team"], "left")
        .select(
            "game_id", "game_date", "team", "pts_paint", "pts_second_chance",
            "pts_off_turnovers", "pts_fast_break", "largest_lead", "lead_changes",
            "times_tied", "attendance", "timeouts_remaining",
        )
    )


# -- shots -----------------------------------------------------------------

# Parts that the games of a date are dealt to, so that a busy date is not one task's.
DATE_PARTS = 4


def game_teams(box_scores: DataFrame, team_info: DataFrame, *also: str) -> DataFrame:
    """League teams of each loaded game with their ids (and the box columns ``also``); guest clubs drop out."""
    teams = team_info.select("team", "team_id")
    return box_scores.select("game_id", "team", *also).distinct().join(teams, "team", "inner").select(
        "game_id", "team", "team_id", *also
    )


def one_date_a_game(*rows: DataFrame) -> bool:
    """True when all rows of a game, through all tables given, carry the same date."""
    dates = reduce(DataFrame.union, [r.select("game_id", "game_date") for r in rows]).groupBy("game_id").agg(
        F.min("game_date").alias("first"), F.max("game_date").alias("last"), F.count_if(F.col("game_date").isNull()).alias("undated")
    )
    return dates.filter((F.col("undated") > 0) | (F.col("first") < F.col("last"))).isEmpty()


def load_shot_charts(shot_feed: DataFrame, teams_of_games: DataFrame) -> DataFrame:
    """Shots of league teams in loaded games, tagged with the team code and
    deduplicated by spot and clock (the smallest ``seq`` wins).

    A game's teams are joined as one row, so the shots are shuffled by game alone, which
    serves the deduplication too. They are looked up in a hash table, without sorting the shots.

    If ``teams_of_games`` has the ``game_date`` (see ``one_date_a_game``), the shots are shuffled by date and part of
    the date's games instead. Then each date's shots are in few tasks, and can be stored by date as they are."""
    game_key, near = ["game_id"], []
    if "game_date" in teams_of_games.columns:
        game_key, near = ["game_id", "game_date", "part"], ["game_date", "part"]
        part = F.pmod(F.hash("game_id"), F.lit(DATE_PARTS))
        shot_feed = shot_feed.withColumn("part", part).repartition(*near)
        teams_of_games = teams_of_games.withColumn("part", part).repartition(*near)
    game = teams_of_games.groupBy(*game_key).agg(F.collect_list(F.struct("team_id", "team")).alias("teams"))
    own = F.filter("teams", lambda team: team["team_id"] == F.col("team_id"))
    tagged = shot_feed.join(game.hint("shuffle_hash"), game_key).withColumn("team", F.explode(own["team"])).select(
        "seq",
        "game_id",
        "game_date",
        "player_id",
        "player_name",
        "team_id",
        "team_name",
        "period",
        "minutes_remaining",
        "seconds_remaining",
        "event_type",
        "action_type",
        "shot_type",
        "shot_zone_basic",
        "shot_zone_area",
        "shot_zone_range",
        "shot_distance",
        "loc_x",
        "loc_y",
        F.col("shot_made_flag").alias("shot_made"),
        "team",
        *near[1:],
    )
    first = Window.partitionBy(*near, *SHOT_KEY).orderBy("seq")
    return tagged.withColumn("place", F.row_number().over(first)).filter("place = 1").select(*SHOT_COLUMNS)


# -- dimensions and snapshots ---------------------------------------------

def build_player_info(
    box_scores: DataFrame, bio_feed: DataFrame, headshot_prefix: str = HEADSHOT_PREFIX
) -> DataFrame:
    """One bio row per player seen in loaded box scores: the latest lookup
    (``fetched_at``, then ``seq``), plus a headshot link.  Players without a
    bio row are absent."""
    seen = box_scores.select(F.col("player_id").alias("person_id")).where(
        F.col("person_id").isNotNull()
    ).distinct()
    latest = keep_last(
        bio_feed.select(
            "person_id", "fetched_at", "seq", "display_first_last", "jersey", "position",
            "height", "weight", "country", "team_abbreviation", "team_name",
        ),
        ["person_id"],
        ["fetched_at", "seq"],
    )
    return latest.join(seen, "person_id", "left_semi").select(
        F.col("person_id").alias("player_id"),
        F.col("display_first_last").alias("player_name"),
        "jersey",
        "position",
        "height",
        "weight",
        "country",
        F.col("team_abbreviation").alias("team"),
        "team_name",
        F.concat(F.lit(headshot_prefix), F.col("person_id").cast("string"), F.lit(".png")).alias(
            "headshot_url"
        ),
    )


def build_team_info(team_directory: DataFrame, logo_prefix: str = LOGO_PREFIX) -> DataFrame:
    """Team dimension from the directory, with a logo link."""
    return team_directory.select(
        "team",
        "team_id",
        "team_name",
        "conference",
        "division",
        F.concat(F.lit(logo_prefix), F.col("team_id").cast("string"), F.lit("/logo.svg")).alias(
            "logo_url"
        ),
    )


def build_team_season(team_season_feed: DataFrame, season: str = SEASON) -> DataFrame:
    """Season ratings per team, renamed and labelled with the season."""
    return team_season_feed.select(
        "team_id",
        "team_name",
        F.col("gp").alias("games_played"),
        F.col("w").alias("wins"),
        F.col("l").alias("losses"),
        F.col("w_pct").alias("win_pct"),
        "off_rating",
        "def_rating",
        "net_rating",
        "ast_pct",
        "ast_to",
        "ast_ratio",
        "oreb_pct",
        "dreb_pct",
        "reb_pct",
        F.col("tm_tov_pct").alias("tov_pct"),
        "efg_pct",
        "ts_pct",
        "pace",
        "pace_per40",
        F.col("poss").alias("possessions"),
        "pie",
        F.lit(season).alias("season"),
    )


def refresh_standings(standings_feed: DataFrame, season: str = SEASON) -> DataFrame:
    """Standings snapshot: the listed columns that exist (exact case), in list
    order, lower-cased, plus the season."""
    present = set(standings_feed.columns)
    kept = [c for c in STANDINGS_COLUMNS if c in present]
    return standings_feed.select(
        *[F.col(f"`{c}`").alias(c.lower()) for c in kept], F.lit(season).alias("season")
    )
