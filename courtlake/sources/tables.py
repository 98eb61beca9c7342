"""Stored tables: reading, idempotent appends and whole-table replacement.

Fact tables are Parquet datasets partitioned by ``game_date`` (never by
``game_id``: partition inference would turn the zero-padded id into a number).
Dimensions and snapshots are small datasets replaced whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake.operators.loading import new_games_only, new_keys_only


# What Spark reports for a folder that is absent or holds no table yet.
MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a stored table; ``schema`` pins the column types when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in MISSING:
            return False
        raise


def not_stored(
    batch: DataFrame, path: str, natural_key: Sequence[str] | None = None, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """The rows of games that the table does not hold yet; with ``natural_key``, the
    rows whose key it does not hold. Only the partitions of ``dates`` are looked through, if given."""
    if not table_exists(batch.sparkSession, path):
        return batch
    stored = read_table(batch.sparkSession, path)
    if dates is not None:
        stored = stored.filter(F.col("game_date").isin(list(dates)))
    return new_keys_only(batch, stored, list(natural_key)) if natural_key else new_games_only(batch, stored)


def append_rows(rows: DataFrame, path: str, partition_by: str = "game_date", *, dealt: bool = False) -> None:
    """Append to a partitioned table.

    Range partitioning with the game as second key gives each writer a contiguous run of partitions, so
    one is written by few tasks (few files), and a hot one is still split between writers by game. Rows
    that are ``dealt`` that way already are only sorted.
    """
    rows = rows.sortWithinPartitions(partition_by, "game_id") if dealt else rows.repartitionByRange(partition_by, "game_id")
    rows.write.mode("append").partitionBy(partition_by).parquet(path)


def replace_partitions(rows: DataFrame, path: str, dates: Sequence[dt.date], partition_by: str = "game_date") -> None:
    """Make ``rows`` the whole content of the partitions of ``dates``; other partitions stay untouched.

    The rows are pinned first, so they may come from those partitions. A date without rows becomes an
    empty partition.
    """
    rows = rows.checkpoint(eager=True)
    filled = {row[0] for row in rows.select(partition_by).distinct().collect()}
    split = rows.repartitionByRange(partition_by, "game_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    split.partitionBy(partition_by).parquet(path)
    for date in set(dates) - filled:
        rows.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{partition_by}={date}")


def append_new_games(
    batch: DataFrame,
    path: str,
    *,
    natural_key: Sequence[str] | None = None,
    dates: Sequence[dt.date] | None = None,
    partition_by: str = "game_date",
    stats_by: Sequence[str] = (),
    dealt: bool = False,
) -> list[dict]:
    """Append the rows of games that the table does not hold yet.

    Rows whose ``game_id`` is already stored are skipped, so running the same
    load twice adds nothing.  With ``natural_key`` the test is per natural key
    instead, which also adds late lines of games that are already stored.
    ``dates`` names the only partitions that can hold rows of the batch's games, where the caller knows them.
    A batch that is ``dealt`` holds new games only, in few tasks for each partition.

    Empty input writes nothing; the first non-empty load creates the table.
    Returns, per ``stats_by`` group, ``rows_added`` and ``games_added``
    (distinct ``game_id``) of this run.

    The new rows are persisted (memory, spilling to disk) so that computing the
    statistics and writing share one evaluation; a lost cached block is
    recomputed from the same file listing, so it cannot skip itself.
    """
    new = (batch if dealt else not_stored(batch, path, natural_key, dates)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = (
            new.groupBy(*stats_by)
            .agg(
                F.count(F.lit(1)).alias("rows_added"),
                F.count_distinct("game_id").alias("games_added"),
            )
            .collect()
        )
        stats = [row.asDict() for row in stats if row["rows_added"] > 0]
        if stats:
            append_rows(new, path, partition_by, dealt=dealt)
        return stats
    finally:
        new.unpersist()


def replace_table(df: DataFrame, path: str, *, keep_old_when_empty: bool = True) -> int:
    """Replace a dimension or snapshot table with ``df``.

    With ``keep_old_when_empty`` an empty input leaves the stored table as it
    is.  Returns the number of rows written (0 when nothing was written).
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = df.count()
        if rows == 0 and keep_old_when_empty:
            return 0
        df.write.mode("overwrite").parquet(path)
        return rows
    finally:
        df.unpersist()
