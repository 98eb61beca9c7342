"""Shot views: zone breakdowns per team and per game, and the quality of each shot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.functions import mean_rounded, ratio_rounded
from courtlake.operators.loading import SHOT_KEY

ZONE_KEYS = ["shot_zone_basic", "shot_zone_area", "shot_zone_range", "shot_type"]

# Basic zones given their own share column, in output order.
MAIN_ZONES = {
    "pct_restricted_area": "Restricted Area",
    "pct_paint_non_ra": "In The Paint (Non-RA)",
    "pct_midrange": "Mid-Range",
    "pct_corner_3_left": "Left Corner 3",
    "pct_corner_3_right": "Right Corner 3",
    "pct_above_break_3": "Above the Break 3",
}


def team_shot_zones(shots: DataFrame) -> DataFrame:
    """Attempts, makes, accuracy and mean distance per team, zone, area,
    range and shot type (NULL values are group values)."""
    return zones_of(zone_totals(shots))


def zone_totals(shots: DataFrame) -> DataFrame:
    """Attempts, makes and distances per team, zone, area, range and shot type."""
    return shots.groupBy("team", *ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("shot_made").cast("long").alias("makes"),
        F.sum("shot_distance").cast("long").alias("s_dist"),
        F.count("shot_distance").alias("n_dist"),
    )


def zones_of(totals: DataFrame) -> DataFrame:
    """``team_shot_zones`` from zone totals."""
    return totals.select(
        "team", *ZONE_KEYS, "attempts", "makes",
        ratio_rounded("makes", "attempts", 3).alias("fg_pct"),
        mean_rounded("s_dist", "n_dist", 1).alias("avg_distance"),
    )


def team_shot_distribution(shots: DataFrame) -> DataFrame:
    """Share of each team's attempts (0-100) in the six main zones; backcourt
    and other zones count only in the total."""
    return distribution_of(distribution_totals(shots))


def distribution_totals(shots: DataFrame) -> DataFrame:
    """Attempts per main zone, all attempts and all makes of every team."""
    aggs = [F.count_if(F.col("shot_zone_basic") == zone).alias(name) for name, zone in MAIN_ZONES.items()]
    return shots.groupBy("team").agg(
        *aggs,
        F.count(F.lit(1)).alias("total_attempts"),
        F.sum("shot_made").cast("long").alias("total_makes"),
    )


def distribution_of(totals: DataFrame) -> DataFrame:
    """``team_shot_distribution`` from its totals."""
    return totals.select(
        "team",
        *[ratio_rounded(F.col(name) * 100, "total_attempts", 1).alias(name) for name in MAIN_ZONES],
        "total_attempts",
        "total_makes",
        ratio_rounded("total_makes", "total_attempts", 3).alias("overall_fg_pct"),
    )


def game_shot_zones(shots: DataFrame) -> DataFrame:
    """Attempts, makes and accuracy per game, team, zone, area, range and type."""
    totals = shots.groupBy("game_id", "game_date", "team", *ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("shot_made").cast("long").alias("makes"),
    )
    return totals.select(
        "game_id", "game_date", "team", *ZONE_KEYS, "attempts", "makes",
        ratio_rounded("makes", "attempts", 3).alias("fg_pct"),
    )


def shot_quality(shots: DataFrame, weight: float = 20.0) -> DataFrame:
    """How likely each shot was to go in, judged by the shots of all other games.

    The chance is the share made among shots of the same type, refined by zone and distance, then
    by action and the last seconds of the clock. Each step counts the step before it
    as ``weight`` further shots, so rare kinds of shots stay near the wider group's share. A game's own
    shots are taken out of every count. Missing attributes form groups of their own.
    """
    kinds = {
        "kind": F.coalesce("shot_type", F.lit("")),
        "zone": F.coalesce("shot_zone_basic", F.lit("")),
        "band": F.coalesce(F.floor(F.col("shot_distance") / 3), F.lit(-1)),
        "action": F.coalesce("action_type", F.lit("")),
        "late": (F.col("minutes_remaining") == 0) & (F.col("seconds_remaining") < 3),
    }
    levels = [["kind"], ["kind", "zone", "band"], list(kinds)]
    described = shots.select(*SHOT_KEY, "team", "shot_made", *[value.alias(name) for name, value in kinds.items()])
    rows = described
    for i, level in reversed(list(enumerate(levels))):  # the finest level's order serves the others too
        same = Window.partitionBy("game_id").orderBy(*level).rangeBetween(Window.currentRow, Window.currentRow)
        rows = rows.withColumn(f"own_{i}", F.count("*").over(same)).withColumn(f"own_made_{i}", F.sum("shot_made").over(same))
    chance = F.lit(0.5)
    finest = described.groupBy(*kinds).agg(F.count("*").alias("all"), F.sum("shot_made").alias("made"))
    for i, level in enumerate(levels):
        totals = finest.groupBy(*level).agg(F.sum("all").alias(f"all_{i}"), F.sum("made").alias(f"made_{i}"))
        rows = rows.join(F.broadcast(totals), level)  # a row for each kind of shot; a shuffle by kind would fill few tasks
        others, made = F.col(f"all_{i}") - F.col(f"own_{i}"), F.col(f"made_{i}") - F.col(f"own_made_{i}")
        chance = (made + weight * chance) / (others + weight)
    worth = F.when(F.col("kind") == "3PT Field Goal", 3).otherwise(2)
    return rows.select(
        *SHOT_KEY, "team", "shot_made",
        (worth * F.col("shot_made")).cast("int").alias("points"),
        chance.alias("make_probability"),
        (worth * chance).alias("expected_points"),
    )


# Sides of the court squares at each zoom level, in tenths of a foot; each level halves the one before.
SQUARES = (160, 80, 40, 20, 10)


def shot_density_map(shots: DataFrame) -> DataFrame:
    """Shots and makes per player, zoom level and square of the court, beside those of all players in the square.

    Shots are counted once in the smallest squares; larger ones add up their four quarters' counts.
    """
    finest = SQUARES[-1]
    counts = shots.groupBy(
        "player_id", F.floor(F.col("loc_x") / finest).cast("int").alias("x"), F.floor(F.col("loc_y") / finest).cast("int").alias("y")
    ).agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("shot_made") == 1).alias("makes"))
    zoom = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.lit(side // finest).alias("times")) for level, side in enumerate(SQUARES)]))
    square = ["level", "square_x", "square_y"]
    own = (
        counts.withColumn("zoom", zoom)
        .groupBy(
            "player_id", "zoom.level",
            F.floor(F.col("x") / F.col("zoom.times")).cast("int").alias("square_x"),
            F.floor(F.col("y") / F.col("zoom.times")).cast("int").alias("square_y"),
        )
        .agg(F.sum("attempts").alias("attempts"), F.sum("makes").alias("makes"))
    )
    everyone = own.groupBy(*square).agg(F.sum("attempts").alias("all_attempts"), F.sum("makes").alias("all_makes"))
    everyone = F.broadcast(everyone)  # a row for each square of the court, however many players there are
    return own.join(everyone, square).select("player_id", *square, "attempts", "makes", "all_attempts", "all_makes")
