"""What to expect of a player in each game, from earlier games only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STATS = ["pts", "reb", "ast"]
# How many games an expectation from before the season counts for, next to games of the season.
PRIOR_GAMES = 2
# How many games the mean of all players counts for, next to a player's games of earlier seasons.
NEWCOMER_GAMES = 3


def player_projections(current: DataFrame, past: DataFrame) -> DataFrame:
    """Expected points, rebounds and assists for every current line, beside the actual ones.

    A player's mean of the season so far is drawn towards that of earlier seasons, which is drawn towards the mean
    of all players. Both pulls fade as games add up. Only lines of earlier dates count; where there are none, 0 is expected.
    """
    columns = ["game_date", "game_id", "player_id", *STATS]
    lines = current.select(*columns, F.lit(True).alias("now")).unionByName(past.select(*columns, F.lit(False).alias("now")))
    lines = lines.withColumn("day", F.unix_date("game_date"))

    def before(column, window):
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    # One row a date, so the running totals of all players are those of few rows.
    dates = lines.groupBy("day").agg(*[f(x).alias(f"{name}_{x}") for x in STATS for name, f in (("sum", F.sum), ("count", F.count))])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    everyone = dates.select(
        "day", *[F.coalesce(F.try_divide(before(f"sum_{x}", earlier), before(f"count_{x}", earlier)), F.lit(0.0)).alias(f"all_{x}") for x in STATS]
    )
    own = Window.partitionBy("player_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    known = lines.select(
        *columns, "day", "now",
        *[
            before(F.when(F.col("now") == now, value), own).alias(f"{name}_{x}")
            for x in STATS
            for now, season in ((True, "season"), (False, "past"))
            for name, value in ((season, F.col(x)), (f"n_{season}", F.col(x).isNotNull().cast("long")))
        ],
    )

    def projected(x: str):
        prior = (F.col(f"past_{x}") + NEWCOMER_GAMES * F.col(f"all_{x}")) / (F.col(f"n_past_{x}") + NEWCOMER_GAMES)
        return (F.col(f"season_{x}") + PRIOR_GAMES * prior) / (F.col(f"n_season_{x}") + PRIOR_GAMES)

    return known.filter("now").join(everyone, "day").select(*columns, *[projected(x).alias(f"projected_{x}") for x in STATS])
