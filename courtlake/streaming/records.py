"""Team records kept current by differences: each update reads the lines of the games that changed, and no others."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators import teams
from courtlake.sources.tables import append_rows, read_table, table_exists


class RecordTotals:
    """Record totals of every team, stored under ``folder``.

    For each game, ``changes`` holds what it added to the totals so far. When a game's lines change, the
    difference to that is added. So it doesn't matter how often a game is updated, or in how many parts its lines
    arrive. An update counts once its name is in ``updates``, which is written last: one that fails on the
    way leaves no trace in the totals, and repeating it makes up for it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.changes, self.totals, self.updates = (os.path.join(folder, name) for name in ("changes", "totals", "updates"))

    def _latest(self) -> tuple[int, str | None]:
        """Number and name of the last complete update."""
        if not table_exists(self.spark, self.updates):
            return 0, None
        return read_table(self.spark, self.updates).agg(F.max(F.struct("number", "update"))).first()[0]

    def current(self) -> DataFrame | None:
        """Totals per team; None before the first update."""
        _, update = self._latest()
        return read_table(self.spark, os.path.join(self.totals, update)) if update else None

    def update(self, lines: DataFrame, dates: Sequence[dt.date]) -> None:
        """Bring the totals up to date with ``lines``: all stored lines of the changed games, which lie on ``dates``."""
        number, last = self._latest()
        game = ["game_id", "game_date", "team"]
        change = teams.record_totals(teams.team_game_results(lines), *game[:2])
        sums = [c for c in change.columns if c not in game]
        if last:
            done = read_table(self.spark, self.updates).select("update")
            known = read_table(self.spark, self.changes).filter(F.col("game_date").isin(list(dates))).join(done, "update", "left_semi")
            known = known.join(lines.select("game_id").distinct(), "game_id", "left_semi")
            change = change.unionByName(known.select(*game, *[(-F.col(c)).alias(c) for c in sums]))
        name = uuid.uuid4().hex
        added = change.groupBy(*game).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
        append_rows(added.withColumn("update", F.lit(name)), self.changes)

        if not table_exists(self.spark, self.changes):  # no game with two teams so far
            return
        new = read_table(self.spark, self.changes).filter(F.col("game_date").isin(list(dates)) & (F.col("update") == name))
        both = new.select("team", *sums)
        if last:
            both = both.unionByName(read_table(self.spark, os.path.join(self.totals, last)))
        both.groupBy("team").agg(*[F.sum(c).alias(c) for c in sums]).write.parquet(os.path.join(self.totals, name))
        self.spark.createDataFrame([(number + 1, name)], "number long, update string").write.mode("append").parquet(self.updates)
