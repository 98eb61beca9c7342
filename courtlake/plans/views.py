"""Publishing the analytical views for SQL use."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.plans.league import League

log = logging.getLogger(__name__)


def register_views(league: League) -> dict[str, DataFrame | None]:
    """Register the fourteen views as temporary views under their names, in
    dependency order.  A view that fails to build is logged and left out; the
    others are still registered.  Returns each view (None when it failed)."""
    registered: dict[str, DataFrame | None] = {}
    for name, build in league.published_views().items():
        try:
            df = build()
            df.createOrReplaceTempView(name)
            registered[name] = df
        except Exception:
            log.exception("view %s could not be published", name)
            registered[name] = None
    return registered


def publish_views(league: League, *, count_rows: bool = True) -> DataFrame:
    """Register the fourteen views as temporary views under their names, in
    dependency order.  A view that fails to build or run is logged and the
    others are still published.

    Returns one row per view with its row count (NULL for a failed view).
    The counts run as one job over the union of the views; if that job fails,
    each view is counted on its own so one failure cannot hide the others.
    """
    spark = league.spark
    registered = register_views(league)
    schema = "view_name string, row_count long"
    if not count_rows:
        return spark.createDataFrame([(n, None) for n in registered], schema)

    def counted(name: str) -> DataFrame:
        return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        )

    ok = [n for n, df in registered.items() if df is not None]
    counts: dict[str, int | None] = {n: None for n in registered}
    try:
        if ok:
            union = counted(ok[0])
            for n in ok[1:]:
                union = union.unionByName(counted(n))
            for row in union.collect():
                counts[row["view_name"]] = row["row_count"]
    except Exception:
        log.exception("counting all views at once failed; counting one by one")
        for n in ok:
            try:
                counts[n] = counted(n).collect()[0]["row_count"]
            except Exception:
                log.exception("view %s failed to run", n)
    return spark.createDataFrame([(n, counts[n]) for n in registered], schema)
