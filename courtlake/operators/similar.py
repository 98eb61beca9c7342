"""Players with similar averages: an exact nearest-neighbour join that doesn't compare all pairs.

Space is cut into cells of about equally many players. Each player is first compared with its own cell. Its k-th
distance there says which other cells could hold a nearer one; only those are looked at.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.operators.dims import only_league

STATS = ["pts", "reb", "ast", "stl", "blk"]
ROW = ["player_name", "player_id", "team"]
# Players in a cell, about, and how many at most are looked at to choose the cells.
CELL = 500
SAMPLE = 100_000


@dataclass
class Cells:
    """Boxes that cover all space without overlap, found by halving the fullest side of each again and again."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, size: int) -> Cells:
        width = points.shape[1]
        waiting, low, high = [(points, np.full(width, -np.inf), np.full(width, np.inf))], [], []
        while waiting:
            inside, least, most = waiting.pop()
            side = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) > size else 0
            cut = np.median(inside[:, side]) if len(inside) > size else np.nan
            below = inside[:, side] < cut
            if below.any() and not below.all():
                waiting.append((inside[below], least, np.where(np.arange(width) == side, cut, most)))
                waiting.append((inside[~below], np.where(np.arange(width) == side, cut, least), most))
            else:
                low.append(least)
                high.append(most)
        return cls(np.array(low), np.array(high))

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a cell that lies within the point's reach."""
        away = np.maximum(np.maximum(self.low - points[:, None], points[:, None] - self.high), 0)
        # The upper side of a box belongs to its neighbour.
        outside = (reach[:, None] == 0) & (points[:, None] == self.high).any(axis=2)
        return np.nonzero((np.sqrt((away**2).sum(axis=2)) <= reach[:, None]) & ~outside)


def _nearest(own: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``others`` for each row of ``own``, leaving out the player itself."""
    found = []
    if len(own) and len(others):
        points, ids = np.stack(others["point"].to_numpy()), others["player_id"].to_numpy()
        for row, point, player in zip(own["row"], own["point"], own["player_id"], strict=True):
            distance = np.where(ids == player, np.inf, np.sqrt(((points - point) ** 2).sum(axis=1)))
            best = np.argsort(distance, kind="stable")[:k]
            found += [(row, others["row"].iat[i], distance[i]) for i in best if np.isfinite(distance[i])]
    return pd.DataFrame(found, columns=["row", "other", "distance"])


def similar_players(averages: DataFrame, team_info: DataFrame, k: int = 5, min_games: int = 10) -> DataFrame:
    """The ``k`` players with the most similar averages for every league player with ``min_games`` games or more.

    Points, rebounds, assists, steals and blocks count alike: each is divided by its standard deviation among these
    players, and one that never varies is left out. A traded player has a row for each team and is never
    compared with itself. Distances are exact; of equally near players any can be listed.
    """
    pool = only_league(averages.filter(F.col("games_played") >= min_games), team_info, "team").dropna(subset=STATS)
    pool = pool.select(*ROW, *STATS)
    spread = pool.agg(*[F.stddev_pop(c).alias(c) for c in STATS]).first()
    used = [c for c in STATS if spread[c]]
    point = F.array(*[F.col(c) / F.lit(spread[c]) for c in used]) if used else F.array(F.lit(0.0))
    rows = pool.select(F.struct(*ROW).alias("row"), "player_id", point.alias("point")).checkpoint(eager=True)
    # Of many players with equal averages, 2k are enough for anyone to find k others among them.
    turn = Window.partitionBy("point", "player_id").orderBy("row")
    order = Window.partitionBy("point").orderBy("turn", "player_id")
    others = rows.withColumn("turn", F.row_number().over(turn)).withColumn("place", F.row_number().over(order))
    others = others.filter(F.col("place") <= 2 * k).select(*[F.col(c).alias(c) for c in ("row", "player_id", "point")])
    total = others.count()
    sample = others.select("point").sample(min(1.0, SAMPLE / max(total, 1)), seed=1).limit(SAMPLE).collect()
    points = np.array([row["point"] for row in sample]).reshape(len(sample), -1) if sample else np.zeros((0, max(len(used), 1)))
    cells = Cells.of(points, max(CELL * len(sample) // max(total, 1), 2 * k))

    def dealt(frame: DataFrame, reach: str) -> DataFrame:
        """The rows, once for every cell within reach."""

        @F.pandas_udf("array<int>")
        def near(points: pd.Series, reach: pd.Series) -> pd.Series:
            row, cell = cells.within(np.stack(points.to_numpy()), reach.to_numpy(dtype=float))
            return pd.Series(np.split(cell.astype("int32"), np.searchsorted(row, np.arange(1, len(points)))))

        return frame.withColumn("cell", F.explode(near("point", F.expr(reach))))

    def searched(queries: DataFrame) -> DataFrame:
        pairs = queries.groupBy("cell").cogroup(placed.groupBy("cell"))
        kind = rows.schema["row"].dataType.simpleString()
        return pairs.applyInPandas(lambda a, b: _nearest(a, b, k), f"row {kind}, other {kind}, distance double")

    placed = dealt(others, "0D")
    at_home = dealt(rows, "0D").checkpoint(eager=True)
    first = searched(at_home).checkpoint(eager=True)
    last = first.groupBy("row").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    queries = rows.join(last, "row", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    elsewhere = dealt(queries, "reach").join(at_home.select("row", "cell"), ["row", "cell"], "left_anti")
    best = Window.partitionBy("row").orderBy("distance", "other")
    found = first.unionByName(searched(elsewhere)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("row.*", "rank", *[F.col(f"other.{c}").alias(f"similar_{c}") for c in ROW], "distance")
