"""Intermediate tables that outlive a lost executor, and go when they are no longer needed."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# Names of the tables written by each operator that is running, the innermost last.
_written: list[list[str]] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; executors and driver all reach it."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    return folder.rstrip("/")


def materialize(frame: DataFrame, **options: object) -> DataFrame:
    """Write the rows to a table in the shared folder and read them back: computed once, lineage cut.
    ``options`` are those of the Parquet writer."""
    spark = frame.sparkSession
    database = "courtlake_" + "".join(c if c.isalnum() else "_" for c in spark.sparkContext.applicationId)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_folder(spark)}/{database}'")
    name = f"{database}.t{uuid.uuid4().hex}"
    frame.write.format("parquet").options(**{"compression": "zstd", **options}).saveAsTable(name)
    if _written:
        _written[-1].append(name)
    return spark.table(name)


def completed(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator write its result and drop all tables that it wrote on the way.

    Its frames are let go too, so that Spark can remove their shuffle files.
    """

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        _written.append([])
        try:
            result = operator(*args, **kwargs)
            own = _written.pop()
        except BaseException:
            _drop(SparkSession.active(), _written.pop())
            raise
        try:
            return materialize(result)
        finally:
            spark = result.sparkSession
            del result
            _drop(spark, own)

    return run


def _drop(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    gc.collect()
