"""Bringing stored box scores up to the provider's latest corrections."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.operators import corrections
from courtlake.plans.league import BOX_SCORES
from courtlake.plans.loads import dated
from courtlake.sources.feeds import Feeds
from courtlake.sources.tables import append_rows, read_table, replace_partitions, table_exists

CORRECTIONS = "stat_corrections"


def apply_stat_corrections(
    spark: SparkSession, root: str, warehouse: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Replace stored box lines that were sent again with other values, and log what changed.

    A first load keeps the first line of each player and game. This job puts the latest one in its
    place, with all its columns, and rewrites only the date partitions that hold a changed line. Every changed stat is
    appended to the ``stat_corrections`` table with the ``seq`` that brought it. Dates can be limited to ``[start, end]``.

    Returns this run's changes: game_date, game_id, player_id, stat, old_value, new_value. A rerun finds
    nothing to change. The log is written first and holds each correction once, so a run that stopped
    halfway is completed by the next one.
    """
    feeds = Feeds(spark, root)
    box_path, log_path = os.path.join(warehouse, BOX_SCORES), os.path.join(warehouse, CORRECTIONS)
    resent = corrections.resent_box_lines(dated(feeds.box, start, end), feeds.scoreboard)
    stored = dated(read_table(spark, box_path), start, end)
    # Pinned, since the partitions it was computed from are about to change.
    changed = corrections.changed_lines(stored, resent).checkpoint(eager=True)
    changes = corrections.stat_changes(changed)
    _log(changes, log_path)
    _replace_lines(changed, box_path)
    return changes.drop("seq")


def _log(changes: DataFrame, path: str) -> None:
    """Append the changes that the log doesn't hold yet."""
    if table_exists(changes.sparkSession, path):
        logged = read_table(changes.sparkSession, path).select(*corrections.KEY, "stat", "seq")
        changes = changes.join(logged, [*corrections.KEY, "stat", "seq"], "left_anti")
    if not changes.isEmpty():
        append_rows(changes, path)


def _replace_lines(changed: DataFrame, path: str) -> None:
    """Put the new lines in the place of the old ones, partition by partition."""
    moved = changed.select(F.explode(F.array("old.game_date", "new.game_date")).alias("game_date")).distinct()
    dates = [row["game_date"] for row in moved.collect()]  # one row for each corrected date
    if not dates:
        return
    stored = read_table(changed.sparkSession, path).filter(F.col("game_date").isin(dates))
    kept = stored.join(changed.select(*corrections.KEY), corrections.KEY, "left_anti").select(*stored.columns)
    replace_partitions(kept.unionByName(changed.select("new.*")), path, dates)
