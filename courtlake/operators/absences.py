"""How teams fare with and without each of their players."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.functions import ratio_rounded

TOTALS = ["games", "wins", "scored", "n_scored", "allowed", "n_allowed"]


def player_absences(box: DataFrame, league_results: DataFrame) -> DataFrame:
    """Record and scoring margin of each player's team in games that they played and games that they missed.

    From their first line for a team until their first line for another one, a player belongs to the
    team, and its league games in that time count. Running totals of the team's games at both ends of such a spell give
    its sums, so players are never paired with games that they missed.
    """
    games = league_results.select(
        "team", "game_date", "game_id",
        F.lit(1).alias("games"),
        (F.col("result") == "W").cast("long").alias("wins"),
        F.coalesce("team_pts", F.lit(0)).alias("scored"),
        F.col("team_pts").isNotNull().cast("long").alias("n_scored"),
        F.coalesce("opponent_pts", F.lit(0)).alias("allowed"),
        F.col("opponent_pts").isNotNull().cast("long").alias("n_allowed"),
    )
    lines = box.select("player_id", "team", "game_date", "game_id", "player_name")
    played = lines.join(games.drop("game_date"), ["game_id", "team"], "left").groupBy("player_id", "team").agg(
        F.max(F.struct("game_date", "game_id", "player_name"))["player_name"].alias("player_name"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_with") for c in TOTALS],
    )
    both = _while_there(lines, games).join(played, ["player_id", "team"])
    for c in TOTALS:
        both = both.withColumn(f"{c}_without", F.col(c) - F.col(f"{c}_with"))
    return both.select(
        "player_id", "team", "player_name",
        *[column for side in ("with", "without") for column in (f"games_{side}", f"wins_{side}", _margin(side))],
    )


def _margin(side: str):
    """Mean points minus mean points allowed."""
    scored, n_scored, allowed, n_allowed = (F.col(f"{c}_{side}") for c in TOTALS[2:])
    return ratio_rounded(scored * n_allowed - allowed * n_scored, n_scored * n_allowed, 1).alias(f"margin_{side}")


def _while_there(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Totals of the team's games while each player belonged to it, where there are any."""
    order = Window.partitionBy("player_id").orderBy("game_date", "game_id")
    moves = (
        lines.withColumn("before", F.lag("team").over(order))
        .filter(F.col("before").isNull() | (F.col("before") != F.col("team")))
        .select("player_id", "team", "before", "game_date", "game_id")
    )
    # Totals up to a departure (or up to now) count, less those up to the arrival.
    arrivals = moves.select("player_id", "team", "game_date", "game_id", F.lit(-1).alias("sign"))
    departures = moves.filter(F.col("before").isNotNull()).select("player_id", F.col("before").alias("team"), "game_date", "game_id", F.lit(1).alias("sign"))
    current = lines.groupBy("player_id").agg(F.max_by("team", F.struct("game_date", "game_id")).alias("team")).withColumn("sign", F.lit(1))
    ends = arrivals.unionByName(departures).unionByName(current, allowMissingColumns=True)

    # A move comes before the game of its date and id, and those who stayed come after all games.
    place = [F.col("game_date").asc_nulls_last(), F.col("game_id").asc_nulls_last(), F.col("sign").isNull()]
    sofar = Window.partitionBy("team").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    rows = games.unionByName(ends, allowMissingColumns=True)
    known = rows.select("player_id", "team", "sign", *[F.coalesce(F.sum(c).over(sofar), F.lit(0)).alias(c) for c in TOTALS])
    there = known.filter(F.col("sign").isNotNull()).groupBy("player_id", "team").agg(*[F.sum(F.col("sign") * F.col(c)).alias(c) for c in TOTALS])
    return there.filter(F.col("games") > 0)
