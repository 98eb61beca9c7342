"""Accounting for landed box-score lines the load does not keep, for feeds that never landed, and for tables that disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.dedupe import keep_first
from courtlake.operators.loading import FINAL, classify_box_lines, conform_box_lines

REJECTED_COLUMNS = [
    "seq", "game_date", "gameId", "teamTricode", "personId", "minutes", "points", "landed_at",
]


def load_audit(box_feed: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """Per landed game date: feed rows split into not final, unreadable or
    zero minutes, repeated, and loaded lines (the four sum to the feed rows).

    Loaded lines are one per ``(gameId, personId)`` among the candidates, so
    the job counts candidate rows per key and then keys per date: two
    map-side-combined aggregations, no distinct-count expansion.
    """
    staged = classify_box_lines(box_feed, scoreboard)
    per_key = staged.groupBy("game_date", "stage", "gameId", "personId").agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_date = per_key.groupBy("game_date").agg(
        F.sum("rows").alias("feed_rows"),
        F.sum(F.when(F.col("stage") == "not_final", F.col("rows")).otherwise(0)).alias("not_final_rows"),
        F.sum(F.when(F.col("stage") == "bad_minutes", F.col("rows")).otherwise(0)).alias("bad_minutes_rows"),
        F.sum(F.when(F.col("stage") == "candidate", F.col("rows") - 1).otherwise(0)).alias("duplicate_rows"),
        F.count_if(F.col("stage") == "candidate").alias("loaded_rows"),
    )
    return per_date.select(
        "game_date",
        *[F.col(c).cast("long").alias(c) for c in
          ("feed_rows", "not_final_rows", "bad_minutes_rows", "duplicate_rows", "loaded_rows")],
    )


def rejected_box_lines(box_feed: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """Every landed box line the load does not keep, with the first reason
    that applies: ``not_final``, ``bad_minutes`` or ``duplicate``.

    Exact repeats are separate rows: of the copies of a key's first line, one
    is loaded and the others are reported as duplicates.
    """
    staged = classify_box_lines(box_feed, scoreboard)
    dropped = staged.filter(F.col("stage") != "candidate").select(
        *REJECTED_COLUMNS, F.col("stage").alias("reason")
    )
    candidates = staged.filter(F.col("stage") == "candidate").select(*REJECTED_COLUMNS)
    first_seq = candidates.groupBy("gameId", "personId").agg(F.min("seq").alias("first_seq"))
    ranked = candidates.join(first_seq, ["gameId", "personId"])
    later = ranked.filter(F.col("seq") > F.col("first_seq")).select(
        *REJECTED_COLUMNS, F.lit("duplicate").alias("reason")
    )
    copies = (
        ranked.filter(F.col("seq") == F.col("first_seq"))
        .groupBy(*REJECTED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    repeated = copies.select(
        *REJECTED_COLUMNS,
        F.explode(F.array_repeat(F.lit("duplicate"), (F.col("copies") - 1).cast("int"))).alias(
            "reason"
        ),
    )
    return dropped.unionByName(later).unionByName(repeated)


def missing_lines(full: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines of ``full`` for games already in ``stored`` whose
    ``(game_id, player_id)`` is not stored yet."""
    stored_games = stored.select("game_id").distinct()
    stored_keys = stored.select("game_id", "player_id")
    return full.join(stored_games, "game_id", "left_semi").join(
        stored_keys, ["game_id", "player_id"], "left_anti"
    ).select(*full.columns)


def refetch_list(
    scoreboard: DataFrame, box_feed: DataFrame, summary_feed: DataFrame, shot_feed: DataFrame, team_directory: DataFrame
) -> DataFrame:
    """Every final game's team for which a box score, game summary or shot chart never landed.

    A game's date and teams come from its first final poll. Any landed row counts, whatever it
    holds. Only the league's teams are asked for shots. The feeds are reduced to one row per
    game and team before they are compared.
    """
    finals = scoreboard.filter(F.col("gameStatus") == FINAL).groupBy(F.col("gameId").alias("game_id")).agg(
        F.min(F.struct("seq", "game_date", "homeTeamTricode", "awayTeamTricode")).alias("first")
    )
    codes = F.array_distinct(F.array("first.homeTeamTricode", "first.awayTeamTricode"))
    due = finals.select("first.game_date", "game_id", F.explode(codes).alias("team")).filter(F.col("team").isNotNull())

    def landed(feed: DataFrame) -> DataFrame:
        return feed.select(F.col("gameId").alias("game_id"), F.col("teamTricode").alias("team")).distinct()

    def missing(rows: DataFrame, table: str) -> DataFrame:
        return rows.select("game_date", "game_id", "team", F.lit(table).alias("table_name"))

    shots_due = due.join(team_directory.select("team", "team_id"), "team")
    without_shots = shots_due.join(shot_feed.select("game_id", "team_id").distinct(), ["game_id", "team_id"], "left_anti")
    return (
        missing(due.join(landed(box_feed), ["game_id", "team"], "left_anti"), "box_scores")
        .unionByName(missing(due.join(landed(summary_feed), ["game_id", "team"], "left_anti"), "game_summary"))
        .unionByName(missing(without_shots, "shot_charts"))
    )


SCORING = ["fga", "fgm", "fg3a", "fg3m", "field_points"]


def reconcile_scoring(box: DataFrame, charts: DataFrame, box_feed: DataFrame) -> DataFrame:
    """Every stat in which a team's box lines of a game disagree with its shot chart.

    ``dropped_value`` is what landed lines add whose player was not loaded for the game. Where it closes
    the gap, those lines explain it. Teams and games that only one of the tables holds are not compared.
    """
    pair = ["game_id", "team"]

    def sums(lines: DataFrame, *more) -> DataFrame:
        points = F.coalesce("pts", F.lit(0)) - F.coalesce("ftm", F.lit(0))
        return lines.withColumn("field_points", points).groupBy(*pair).agg(*more, *[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in SCORING])

    def long(wide: DataFrame, value: str, *more: str) -> DataFrame:
        return wide.unpivot([*pair, *more], SCORING, "stat", value)

    made, three = F.col("shot_made") == 1, F.coalesce(F.col("shot_type") == "3PT Field Goal", F.lit(False))
    shots = charts.groupBy(*pair).agg(
        F.count("*").alias("fga"), F.count_if(made).alias("fgm"), F.count_if(three).alias("fg3a"), F.count_if(three & made).alias("fg3m"),
        F.sum(F.when(~made, 0).when(three, 3).otherwise(2)).alias("field_points"),
    )
    loaded = long(sums(box, F.min("game_date").alias("game_date")), "box_value", "game_date")
    gaps = loaded.join(long(shots, "chart_value"), [*pair, "stat"]).filter(F.col("box_value") != F.col("chart_value"))

    landed = conform_box_lines(box_feed).select("seq", *pair, "player_id", "pts", "ftm", *SCORING[:-1])
    dropped = keep_first(landed, [*pair, "player_id"]).join(box.select("game_id", "player_id"), ["game_id", "player_id"], "left_anti")
    return gaps.join(long(sums(dropped), "dropped_value"), [*pair, "stat"], "left").select(
        "game_date", *pair, "stat", "box_value", "chart_value", F.coalesce("dropped_value", F.lit(0)).alias("dropped_value")
    )
