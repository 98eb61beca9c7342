"""Attaching dimension attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_team(df: DataFrame, team_info: DataFrame, on: str, attrs: dict[str, str]) -> DataFrame:
    """Left-join team attributes by team code.

    ``attrs`` maps a ``team_info`` column to its output name.  Spark broadcasts
    the team dimension as long as it is small.
    """
    side = team_info.select(
        F.col("team").alias(on), *[F.col(src).alias(dst) for src, dst in attrs.items()]
    )
    return df.join(side, on, "left")


def league_codes(team_info: DataFrame) -> DataFrame:
    """The league's team codes, for semi-joins that keep league teams only."""
    return team_info.select("team").distinct()


def only_league(df: DataFrame, team_info: DataFrame, *cols: str) -> DataFrame:
    """Rows whose every column in ``cols`` is a league team code."""
    codes = league_codes(team_info)
    order = df.columns
    for c in cols:
        df = df.join(codes.withColumnRenamed("team", c), c, "left_semi")
    return df.select(*order)
