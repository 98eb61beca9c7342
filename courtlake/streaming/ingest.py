"""Incremental loading of landed feeds with Structured Streaming.

A landing folder receives files named ``<feed>*.parquet``.  One file stream
per feed picks up whatever landed since the last run; its checkpoint records
the files already consumed, so a stopped run restarts without loss or
duplicates.

Each micro-batch is handled in ``foreachBatch``:

1. The raw rows are staged under ``<warehouse>/_landed/<feed>/batch=<id>``,
   partitioned by ``game_date``.  Staging only appends: a replayed batch
   stages exact copies (same ``seq``), which the loaders collapse, so nothing
   is ever deleted and the result is unchanged.
2. The games the batch touches are *reconciled*: their staged rows are loaded
   with the batch loaders (final games only, readable minutes, smallest
   ``seq`` per natural key) and appended to the fact tables when their natural
   key is new.  The staged rows are found by game id, in the date partitions
   that hold those games, and only these partitions of the fact tables are
   looked through.

A game's lines count once the game has a final scoreboard poll, wherever that
poll lands: a scoreboard batch reconciles the games it finalises.  Since
landing order follows ``seq``, the first line of a natural key to be loaded
is the one with the smallest ``seq``; a later line under an existing key is
ignored, and a late line under a new key is added.

The feeds are processed one after another (scoreboard, box scores,
summaries, shots) with ``availableNow`` triggers, so no two batches append to
a table at the same time.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators import loading, teams
from courtlake.plans.league import BOX_SCORES, GAME_SUMMARY, SHOT_CHARTS
from courtlake.sources.feeds import FEEDS
from courtlake.sources.tables import append_new_games, read_table, replace_table, table_exists
from courtlake.streaming.records import RecordTotals

STREAMED_FEEDS = ["scoreboard_feed", "box_score_feed", "game_summary_feed", "shot_feed"]
GAME_ID_COLUMN = {
    "scoreboard_feed": "gameId",
    "box_score_feed": "gameId",
    "game_summary_feed": "gameId",
    "shot_feed": "game_id",
}
NATURAL_KEYS = {
    BOX_SCORES: ["game_id", "player_id"],
    GAME_SUMMARY: ["game_id", "team"],
    SHOT_CHARTS: loading.SHOT_KEY,
}
TEAM_RECORDS = "team_records"


@dataclass
class Ingest:
    """Incremental load of one landing folder into one warehouse."""

    spark: SparkSession
    landing: str
    warehouse: str
    checkpoint: str
    max_files_per_trigger: int | None = None
    keep_team_records: bool = False

    # -- staging -------------------------------------------------------------

    def _staged_path(self, feed: str) -> str:
        return os.path.join(self.warehouse, "_landed", feed)

    def staged(self, feed: str) -> DataFrame | None:
        path = self._staged_path(feed)
        try:
            df = self.spark.read.schema(FEEDS[feed]).option("basePath", path).parquet(path)
            df.schema
            return df
        except AnalysisException:
            return None

    def _stage(self, feed: str, batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(self._staged_path(feed), f"batch={batch_id}")
        ranged = batch.repartitionByRange("game_date", GAME_ID_COLUMN[feed])
        ranged.write.mode("append").partitionBy("game_date").parquet(target)

    def _stream(self, feed: str) -> DataFrame:
        reader = self.spark.readStream.schema(FEEDS[feed]).option(
            "pathGlobFilter", f"{feed}*.parquet"
        )
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.landing)

    # -- reconciling -----------------------------------------------------------

    def _table(self, name: str) -> str:
        return os.path.join(self.warehouse, name)

    def _scoped(self, df: DataFrame, scope: DataFrame, id_col: str) -> tuple[DataFrame, list[dt.date]]:
        """The rows of the games in ``scope``, whatever date they landed under, and their dates. The dates are
        looked up first, so that only those partitions are read in full."""
        ids = scope.select(F.col("game_id").alias(id_col))
        found = df.select("game_date", id_col).join(ids, id_col, "left_semi").select("game_date").distinct()
        dates = [row.game_date for row in found.collect()]
        return df.filter(F.col("game_date").isin(dates)).join(ids, id_col, "left_semi"), dates

    def _append(self, rows: DataFrame, name: str, dates: list[dt.date]) -> None:
        append_new_games(rows, self._table(name), natural_key=NATURAL_KEYS[name], dates=dates)

    def reconcile(self, scope: DataFrame, tables: tuple[str, ...] = (BOX_SCORES, GAME_SUMMARY, SHOT_CHARTS)) -> None:
        """Load the staged rows of the games in ``scope`` (column
        ``game_id``) into ``tables``."""
        scope = scope.select("game_id").distinct().persist()
        try:
            if scope.isEmpty():
                return
            scoreboard = self.staged("scoreboard_feed")
            if scoreboard is None:
                return
            box = self.staged("box_score_feed") if BOX_SCORES in tables else None
            if box is not None:
                landed, dates = self._scoped(box, scope, "gameId")
                self._append(loading.load_box_scores(landed, scoreboard), BOX_SCORES, dates)
            summary = self.staged("game_summary_feed") if GAME_SUMMARY in tables else None
            if summary is not None:
                landed, dates = self._scoped(summary, scope, "gameId")
                self._append(loading.load_game_summaries(landed, scoreboard), GAME_SUMMARY, dates)
            shots = self.staged("shot_feed") if SHOT_CHARTS in tables else None
            if not table_exists(self.spark, self._table(BOX_SCORES)):
                return
            directory = self.spark.read.schema(FEEDS["team_directory"]).parquet(
                os.path.join(self.landing, "team_directory.parquet")
            )
            team_info = loading.build_team_info(directory)
            stored, stored_dates = self._scoped(read_table(self.spark, self._table(BOX_SCORES)), scope, "game_id")
            if shots is not None:
                landed, dates = self._scoped(shots, scope, "game_id")
                self._append(loading.load_shot_charts(landed, loading.game_teams(stored, team_info)), SHOT_CHARTS, dates)
            if self.keep_team_records and BOX_SCORES in tables:
                self.refresh_team_records(stored, stored_dates, team_info)
        finally:
            scope.unpersist()

    def refresh_team_records(self, lines: DataFrame, dates: list[dt.date], team_info: DataFrame) -> None:
        """Bring the team records up to date with the stored ``lines`` of changed games, which lie on ``dates``."""
        totals = RecordTotals(self.spark, self._table("_record_totals"))
        totals.update(lines, dates)
        current = totals.current()
        if current is not None:
            records = teams.records_of(current, team_info).select(*RECORD_COLUMNS)
            replace_table(records, self._table(TEAM_RECORDS), keep_old_when_empty=False)

    def _on_batch(self, feed: str):
        id_col = GAME_ID_COLUMN[feed]
        # the tables a batch of this feed can change: a final poll releases
        # every feed of its game; box lines also decide whose shots load
        tables = {
            "scoreboard_feed": (BOX_SCORES, GAME_SUMMARY, SHOT_CHARTS),
            "box_score_feed": (BOX_SCORES, SHOT_CHARTS),
            "game_summary_feed": (GAME_SUMMARY,),
            "shot_feed": (SHOT_CHARTS,),
        }[feed]

        def handle(batch: DataFrame, batch_id: int) -> None:
            self._stage(feed, batch, batch_id)
            touched = batch
            if feed == "scoreboard_feed":
                touched = batch.filter(F.col("gameStatus") == loading.FINAL)
            self.reconcile(touched.select(F.col(id_col).alias("game_id")), tables)

        return handle

    # -- running -------------------------------------------------------------------

    def run(self, feeds: list[str] | None = None) -> None:
        """Consume everything landed for each feed, then stop."""
        for feed in feeds or STREAMED_FEEDS:
            query = (
                self._stream(feed)
                .writeStream.foreachBatch(self._on_batch(feed))
                .option("checkpointLocation", os.path.join(self.checkpoint, feed))
                .trigger(availableNow=True)
                .queryName(f"ingest_{feed}_{abs(hash(self.warehouse)) % 10**8}")
                .start()
            )
            query.awaitTermination()

    def box_scores(self) -> DataFrame:
        """The stored box scores; no rows while no game was final."""
        if not table_exists(self.spark, self._table(BOX_SCORES)):
            feeds = [self.spark.createDataFrame([], FEEDS[name]) for name in ("box_score_feed", "scoreboard_feed")]
            return loading.load_box_scores(*feeds)
        return read_table(self.spark, self._table(BOX_SCORES)).select(*loading.BOX_COLUMNS)


RECORD_COLUMNS = [
    "team", "games_played", "wins", "losses", "win_pct", "avg_pts", "avg_pts_allowed",
    "avg_point_diff",
]


def team_records_from_box(box: DataFrame, team_info: DataFrame) -> DataFrame:
    """Win-loss records of every team from stored box lines."""
    return teams.team_records(teams.team_game_results(box), team_info).select(*RECORD_COLUMNS)


def ingest_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, **options) -> DataFrame:
    """Load whatever landed since the last run into the fact tables and
    return the stored box scores."""
    job = Ingest(spark, landing, warehouse, checkpoint, **options)
    job.run()
    return job.box_scores()


def stream_team_records(
    spark: SparkSession, landing: str, warehouse: str, checkpoint: str, **options
) -> DataFrame:
    """Keep the team records snapshot current while box lines stream in: every micro-batch adds what its
    games changed.  Returns the snapshot."""
    job = Ingest(spark, landing, warehouse, checkpoint, keep_team_records=True, **options)
    job.run(["scoreboard_feed", "box_score_feed"])
    path = os.path.join(warehouse, TEAM_RECORDS)
    if not table_exists(spark, path):
        directory = spark.read.schema(FEEDS["team_directory"]).parquet(os.path.join(landing, "team_directory.parquet"))
        return team_records_from_box(job.box_scores(), loading.build_team_info(directory))
    return read_table(spark, path)
