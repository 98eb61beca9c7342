"""What the provider changed in box lines after they were first sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.operators.loading import BOX_COLUMNS, conform_box_lines, only_final, played

KEY = ["game_id", "player_id"]
STATS = [c for c in BOX_COLUMNS if c not in ("game_date", "team", "player_name", *KEY)]


def resent_box_lines(box_feed: DataFrame, scoreboard: DataFrame) -> DataFrame:
    """The latest cleaned line (largest ``seq``) of every player and game that landed more than
    once under different ``seq``. Exact copies are no resends."""
    lines = played(conform_box_lines(only_final(box_feed, scoreboard)))
    latest = [F.max_by(c, "seq").alias(c) for c in BOX_COLUMNS if c not in KEY]
    sent = lines.groupBy(*KEY).agg(F.min("seq").alias("first_seq"), F.max("seq").alias("seq"), *latest)
    return sent.filter(F.col("first_seq") < F.col("seq")).select("seq", *BOX_COLUMNS)


def _differs(c: str) -> Column:
    return ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))


def changed_lines(stored: DataFrame, resent: DataFrame) -> DataFrame:
    """Stored lines that differ from the resent one in any column: the key, ``seq``, and both lines as ``old`` and ``new``."""
    old = stored.select(*KEY, F.struct(*BOX_COLUMNS).alias("old"))
    new = resent.select(*KEY, "seq", F.struct(*BOX_COLUMNS).alias("new"))
    return old.join(new, KEY).filter(~F.col("old").eqNullSafe(F.col("new"))).select(*KEY, "seq", "old", "new")


def stat_changes(changed: DataFrame) -> DataFrame:
    """One row for every stat whose value changed, NULL being a value of its own: the new line's date,
    the key, ``stat``, ``old_value``, ``new_value`` and the ``seq`` that brought it."""
    each = F.array(
        *[
            F.when(
                _differs(c),
                F.struct(
                    F.lit(c).alias("stat"),
                    F.col(f"old.{c}").cast("double").alias("old_value"),
                    F.col(f"new.{c}").cast("double").alias("new_value"),
                ),
            )
            for c in STATS
        ]
    )
    return changed.select(F.col("new.game_date").alias("game_date"), *KEY, F.explode(F.array_compact(each)).alias("change"), "seq").select(
        "game_date", *KEY, "change.*", "seq"
    )
