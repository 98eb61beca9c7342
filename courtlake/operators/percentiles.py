"""Percentiles of game values from season summaries that can be merged.

A summary says how often a player reached each value of a stat in a season. A basketball line takes few
different values, so a summary stays small however many games it covers. Summaries are merged by adding up
their counts, in any order, and percentiles of merged summaries are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.operators.seasons import CAREER, REGULAR

STATS = ["pts", "reb", "ast"]
PERCENTS = [10, 25, 50, 75, 90]


def season_summaries(lines: DataFrame) -> DataFrame:
    """One row per season, player and stat with ``counts``: each value and the number of games that had it.

    ``lines`` are labelled player lines; regular-season games count, and missing values don't.
    """
    regular = lines.filter((F.col("stage") == REGULAR) & F.col("season").isNotNull())
    values = regular.unpivot(["season", "player_id"], STATS, "stat", "value").filter(F.col("value").isNotNull())
    key = ["season", "player_id", "stat"]
    counts = values.groupBy(*key, "value").agg(F.count("*").alias("games"))
    return counts.groupBy(*key).agg(F.collect_list(F.struct("value", "games")).alias("counts"))


def player_percentiles(summaries: DataFrame) -> DataFrame:
    """Percentiles of each player and, with a null ``player_id``, of all players: per season and as season ``Career``.

    ``p10`` is the smallest value that at least a tenth of the games don't exceed; the others likewise.
    """
    counts = (
        summaries.select("season", "player_id", "stat", F.inline("counts"))
        .withColumn("season", F.explode(F.array("season", F.lit(CAREER))))
        .groupBy("season", "player_id", "stat", "value")
        .agg(F.sum("games").alias("games"))
        .withColumn("player_id", F.explode(F.array("player_id", F.lit(None))))
        .groupBy("season", "player_id", "stat", "value")
        .agg(F.sum("games").alias("games"))
    )
    group = Window.partitionBy("season", "player_id", "stat")
    placed = counts.withColumn("reached", F.sum("games").over(group.orderBy("value"))).withColumn("total", F.sum("games").over(group))
    return placed.groupBy("season", "player_id", "stat").agg(
        F.sum("games").alias("games"),
        *[F.min(F.when(F.col("reached") * 100 >= F.col("total") * p, F.col("value"))).alias(f"p{p}") for p in PERCENTS],
    )
