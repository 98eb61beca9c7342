"""Choosing one row per group with an explicit total order.

``pick_first`` aggregates ``min(struct(order..., rest...))`` per group.  The
aggregation is combined map-side, so a very large group (for example every
line of players without a family name, who share a NULL display name) is
reduced before the shuffle rather than sorted inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_first(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``group``: the smallest row under ``order`` (then under the
    remaining columns, so ties cannot pick arbitrarily)."""
    group = list(group)
    rest = [c for c in df.columns if c not in group]
    keyed = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    packed = df.groupBy(*group).agg(
        F.min(F.struct(*keyed, *[F.col(c) for c in rest])).alias("_pick")
    )
    return packed.select(*group, *[F.col(f"_pick.{c}").alias(c) for c in rest]).select(*df.columns)


def descending(c: str | Column) -> Column:
    """Order key that sorts a numeric column from largest to smallest, NULLs last."""
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(col.isNull().alias("n"), (-col).alias("v"))
