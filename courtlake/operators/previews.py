"""What was known of both teams before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.functions import ratio_rounded
from courtlake.operators.dims import only_league

RECENT = 5


def match_previews(scoreboard: DataFrame, league_results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Record, form, margin, rest and earlier meetings of both league teams before each game, played or not.

    Only results of earlier dates count. Sides and date are those of the game's latest scoreboard poll.
    Each team's results and previews are put in one order of dates, so running totals up to the day
    before give what each preview needs, without pairing previews with results.
    """
    latest = scoreboard.groupBy(F.col("gameId").alias("game_id")).agg(
        F.max_by(F.struct("game_date", F.col("homeTeamTricode").alias("home"), F.col("awayTeamTricode").alias("away")), "seq").alias("poll")
    )
    games = latest.select("game_id", "poll.*").filter(F.col("home") != F.col("away"))
    games = only_league(games, team_info, "home", "away")

    def side(team: str, opponent: str) -> DataFrame:
        return games.select("game_date", "game_id", F.col(team).alias("team"), F.col(opponent).alias("opponent"), F.lit(team == "home").alias("at_home"))

    previews = side("home", "away").unionByName(side("away", "home"))
    order = Window.partitionBy("team").orderBy("game_date", "game_id", "opponent")
    won = (F.col("result") == "W").cast("long")
    results = league_results.select(
        "game_date", "game_id", "team", "opponent", "team_pts", "opponent_pts", won.alias("won"), (F.col("result") == "L").cast("long").alias("lost")
    ).withColumn("form", F.sum("won").over(order.rowsBetween(1 - RECENT, 0)))
    results = results.withColumn("place", F.struct("game_date", "game_id", "opponent"))
    rows = results.unionByName(previews, allowMissingColumns=True).withColumn("day", F.unix_date("game_date"))
    team = Window.partitionBy("team").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    pair = Window.partitionBy("team", "opponent").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)

    def total(column: str, window=team):
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    known = rows.select(
        "game_date", "game_id", "team", "opponent", "at_home", "day",
        total("won").alias("wins"),
        total("lost").alias("losses"),
        F.coalesce(F.max(F.struct("place", "form")).over(team)["form"], F.lit(0)).alias("recent_wins"),
        F.sum("team_pts").over(team).alias("points"),
        F.count("team_pts").over(team).alias("scored"),
        F.sum("opponent_pts").over(team).alias("allowed"),
        F.count("opponent_pts").over(team).alias("conceded"),
        F.max(F.when(F.col("won").isNotNull(), F.col("day"))).over(team).alias("last_day"),
        F.count("won").over(pair).alias("meetings"),
        total("won", pair).alias("meetings_won"),
    ).filter(F.col("at_home").isNotNull())
    margin = F.col("points") * F.col("conceded") - F.col("allowed") * F.col("scored")
    return known.select(
        "game_date", "game_id", "team", "opponent", "at_home", "wins", "losses", "recent_wins",
        ratio_rounded(margin, F.col("scored") * F.col("conceded"), 1).alias("avg_margin"),
        (F.col("day") - F.col("last_day")).alias("rest_days"), "meetings", "meetings_won",
    )
