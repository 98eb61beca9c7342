"""Trailing means are the same whatever the length of a series and the partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtlake.operators import players, reports, teams
from courtlake.operators.sequence import trailing
from courtlake.plans.league import League
from tests.conftest import data_dir
from tests.helpers import normalize


def rows(df):
    return normalize(tuple(r) for r in df.collect())


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_long_series_equals_plain_window(spark, coalesce):
    """500,000 lines of one NULL name, spread over many partitions."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        lines = spark.range(0, 500_000, 1, 40).select(
            F.lit(None).cast("string").alias("name"),
            F.expr("date_add(date'2025-10-21', cast(pmod(xxhash64(id), 174) as int))").alias("day"),
            "id",
            F.pmod(F.hash("id"), F.lit(60)).alias("pts"),
        )
        found = trailing(lines, "name", "day", ["id"], {"sum_15": ("pts", 15)}, lambda c, w: F.sum(c).over(w))
        window = Window.partitionBy("name").orderBy("day", "id").rowsBetween(-14, 0)
        plain = lines.withColumn("plain", F.sum("pts").over(window)).select("id", "plain")
        both = found.join(plain, "id")
        assert both.count() == 500_000
        assert both.filter(F.col("sum_15") != F.col("plain")).isEmpty()
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chunks_do_not_show(spark, scale):
    box = League.from_feeds(spark, data_dir(scale)).box_scores
    assert rows(players.player_rolling_averages(box, chunk=3)) == rows(players.player_rolling_averages(box))


def test_game_log_numbers_every_line_of_a_player(spark):
    box = League.from_feeds(spark, data_dir("sf0.01")).box_scores
    log = reports.player_game_log(box, teams.team_game_results(box))
    check = log.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("row_number").alias("top"), F.countDistinct("row_number").alias("d")
    )
    assert check.filter((F.col("top") != F.col("n") - 1) | (F.col("d") != F.col("n"))).isEmpty()
