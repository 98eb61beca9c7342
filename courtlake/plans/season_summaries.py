"""Stored season summaries, from which percentiles of any seasons are worked out without their game lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators.percentiles import season_summaries
from courtlake.sources.tables import read_table, table_exists


class SeasonSummaries:
    """The summaries stored under ``path``: one per season, player and stat.

    Each ``add`` brings whole seasons. A season that is added again, as the current one is while it goes on,
    takes the place of its earlier summaries; other seasons are left as they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, lines: DataFrame) -> None:
        """Summarise the labelled player lines, which hold all games of their seasons."""
        edition = 1
        if table_exists(self.spark, self.path):
            edition += read_table(self.spark, self.path).agg(F.max("edition")).first()[0] or 0
        season_summaries(lines).withColumn("edition", F.lit(edition)).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The latest summaries of every season."""
        stored = read_table(self.spark, self.path)
        latest = stored.groupBy("season").agg(F.max("edition").alias("edition"))
        return stored.join(latest, ["season", "edition"], "left_semi").drop("edition")
