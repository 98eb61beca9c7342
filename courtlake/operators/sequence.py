"""Trailing frames over ordered series of any length.

A window over a whole series puts all its rows into one task, and a series can hold a
large part of a table: every player without a family name shares a NULL name. So each
row first gets its position in its series, from the number of rows on earlier
dates and its place within the date. Frames are then taken in chunks of positions,
with the rows just before a chunk copied into it. Every series takes this way,
whatever its length.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

CHUNK = 10_000


def with_positions(df: DataFrame, series: str, date: str, order: Sequence[str]) -> DataFrame:
    """Adds ``_series`` (never NULL) and ``_position``, the place of each row in its
    series by ``date`` and then ``order``, from 0."""
    rows = df.withColumn("_series", F.coalesce(F.concat(F.lit("="), F.col(series).cast("string")), F.lit("~")))
    dates = rows.groupBy("_series", date).agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_series").orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    dates = dates.select("_series", date, F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("_series", date).orderBy(*order)
    placed = rows.join(dates, ["_series", date])
    return placed.withColumn("_position", F.col("_earlier") + F.row_number().over(within) - 1).drop("_earlier")


def trailing(
    df: DataFrame,
    series: str,
    date: str,
    order: Sequence[str],
    frames: dict[str, tuple[str, int]],
    build: Callable[[str, WindowSpec], Column],
    chunk: int = CHUNK,
) -> DataFrame:
    """Trailing-frame aggregates within ordered series.

    ``frames`` maps an output name to ``(column, n)``: a frame of the current row and up
    to ``n - 1`` rows before it. ``build(column, window)`` returns the output expression for
    one frame. ``date`` is never NULL.
    """
    before = max(n for _, n in frames.values()) - 1
    placed = with_positions(df, series, date, order)
    own = F.floor(F.col("_position") / chunk)
    last = F.floor((F.col("_position") + before) / chunk)
    copied = placed.withColumn("_own", own).withColumn("_chunk", F.explode(F.sequence(own, last)))
    window = Window.partitionBy("_series", "_chunk").orderBy("_position")
    framed = copied.select(
        *df.columns,
        "_own",
        "_chunk",
        *[build(column, window.rowsBetween(1 - n, Window.currentRow)).alias(name) for name, (column, n) in frames.items()],
    )
    return framed.filter(F.col("_own") == F.col("_chunk")).drop("_own", "_chunk")
