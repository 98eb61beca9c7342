"""Keep-first deduplication that stays cheap under skew.

"Keep the row with the smallest ``seq`` per key" is one aggregation, combined map-side:
a key repeated millions of times (a retried file landing over and over) is
collapsed before the shuffle. Each column is an aggregate of its own, so a query
that needs three columns reads, sorts and shuffles only those.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per ``key``: the smallest in ``order``. Rows of a key that are equal in
    ``order`` must be copies, as landed rows with one ``seq`` are."""
    return _keep(df, key, order, F.min_by)


def keep_last(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the largest in ``order``, of rows that differ in it."""
    return _keep(df, key, order, F.max_by)


def _keep(df: DataFrame, key: Sequence[str], order: Sequence[str], choose: Callable[..., Column]) -> DataFrame:
    by = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    rest = [choose(c, by).alias(c) for c in df.columns if c not in key]
    return df.groupBy(*key).agg(*rest).select(*df.columns)
