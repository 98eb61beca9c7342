"""Readers for landed feeds.

A landing root holds one Parquet dataset per feed, named ``<feed>.parquet``
(a file or a folder of files).  Every fact feed carries ``seq`` (landing
order) and ``landed_at``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from courtlake.sources import schemas

# Feed name -> declared schema (None: read with the file's own schema).
FEEDS = {
    "scoreboard_feed": schemas.SCOREBOARD,
    "box_score_feed": schemas.BOX_SCORE,
    "past_box_feed": schemas.BOX_SCORE,
    "schedule_feed": schemas.SCHEDULE,
    "game_summary_feed": schemas.GAME_SUMMARY,
    "game_info_feed": schemas.GAME_INFO,
    "line_score_feed": schemas.LINE_SCORE,
    "shot_feed": schemas.SHOT,
    "player_bio_feed": schemas.PLAYER_BIO,
    "team_directory": schemas.TEAM_DIRECTORY,
    "team_season_feed": schemas.TEAM_SEASON,
    "standings_feed": schemas.STANDINGS,
}


def feed_path(root: str, feed: str) -> str:
    return os.path.join(root, f"{feed}.parquet")


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Scan one landed feed with its declared schema."""
    if feed not in FEEDS:
        raise KeyError(f"unknown feed {feed!r}; known feeds: {sorted(FEEDS)}")
    reader = spark.read
    schema = FEEDS[feed]
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(feed_path(root, feed))


@dataclass
class Feeds:
    """Lazy accessors for the feeds under one landing root.

    Each accessor returns a fresh scan, so filters and projections applied by
    the caller reach the Parquet reader.
    """

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def feed(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.root, name)
        return self._cache[name]

    @property
    def scoreboard(self) -> DataFrame:
        return self.feed("scoreboard_feed")

    @property
    def box(self) -> DataFrame:
        return self.feed("box_score_feed")

    @property
    def past_box(self) -> DataFrame:
        return self.feed("past_box_feed")

    @property
    def schedule(self) -> DataFrame:
        return self.feed("schedule_feed")

    @property
    def summary(self) -> DataFrame:
        return self.feed("game_summary_feed")

    @property
    def game_info(self) -> DataFrame:
        return self.feed("game_info_feed")

    @property
    def line_score(self) -> DataFrame:
        return self.feed("line_score_feed")

    @property
    def shots(self) -> DataFrame:
        return self.feed("shot_feed")

    @property
    def bio(self) -> DataFrame:
        return self.feed("player_bio_feed")

    @property
    def team_directory(self) -> DataFrame:
        return self.feed("team_directory")

    @property
    def team_season(self) -> DataFrame:
        return self.feed("team_season_feed")

    @property
    def standings(self) -> DataFrame:
        return self.feed("standings_feed")
