"""The fourteen analytical views as stored tables that any session can read by name.

Views over whole seasons are kept as partial sums. A refresh adds the sums of the games loaded since the last one and
works the views out from the result, without reading older games. Views with a row for each game or line are stored by date, and
a refresh writes only the dates that changed.

Everything under a refresh's version number is complete before the number counts, and names are
switched to a view's new version when it is written. So a refresh that fails leaves the last one in place.
"""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.operators import players, shots, teams
from courtlake.plans.league import BOX_SCORES, GAME_SUMMARY, SHOT_CHARTS, League
from courtlake.sources.tables import append_rows, read_table, replace_partitions, table_exists

log = logging.getLogger(__name__)

# Lines before a new one that its longest trailing mean covers.
TRAIL = 14


@dataclass(frozen=True)
class Sums:
    """Partial sums of new facts by ``keys``. Those of several loads are combined by adding (or by ``combine``)."""

    facts: str
    keys: Sequence[str]
    of: Callable[[DataFrame], DataFrame]
    combine: Callable[[str], Column] = F.sum

    def merged(self, old: DataFrame | None, new: DataFrame) -> DataFrame:
        both = self.of(new) if old is None else self.of(new).unionByName(old)
        kinds = dict(both.dtypes)
        values = [self.combine(c).cast(kinds[c]).alias(c) for c in both.columns if c not in self.keys]
        return both.groupBy(*self.keys).agg(*values)


def _from_results(totals: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    return lambda box: totals(teams.team_game_results(box))


SUMS = {
    "stints": Sums(BOX_SCORES, players.STINT, players.stint_totals),
    "spreads": Sums(BOX_SCORES, players.STINT, players.spread_totals),
    "highs": Sums(BOX_SCORES, players.STINT, players.player_season_highs, F.max),
    "opponents": Sums(
        BOX_SCORES, [*players.STINT, "opponent"], lambda box: players.opponent_totals(box, teams.team_game_results(box))
    ),
    "records": Sums(BOX_SCORES, ["team"], _from_results(teams.record_totals)),
    "months": Sums(BOX_SCORES, ["team", "month"], _from_results(teams.monthly_totals)),
    "meetings": Sums(BOX_SCORES, ["team", "opponent"], _from_results(teams.meeting_totals)),
    "summaries": Sums(GAME_SUMMARY, ["team"], teams.summary_totals),
    "zones": Sums(SHOT_CHARTS, ["team", *shots.ZONE_KEYS], shots.zone_totals),
    "distribution": Sums(SHOT_CHARTS, ["team"], shots.distribution_totals),
}

# View -> the sums it is worked out from, and how.
SUMMED = {
    "player_averages": ("stints", lambda sums, lg: players.averages_of(sums, lg.player_info, lg.team_info)),
    "player_advanced_stats": (
        "stints", lambda sums, lg: players.advanced_of(sums, lg.player_info, lg.team_info, lg.team_season)
    ),
    "player_consistency": ("spreads", lambda sums, lg: players.consistency_of(sums)),
    "player_season_highs": ("highs", lambda sums, lg: sums),
    "team_records": ("records", lambda sums, lg: teams.records_of(sums, lg.team_info)),
    "team_monthly_stats": ("months", lambda sums, lg: teams.monthly_of(sums, lg.team_info)),
    "team_vs_team": ("meetings", lambda sums, lg: teams.meetings_of(sums, lg.team_info)),
    "team_advanced_stats": ("summaries", lambda sums, lg: teams.summary_averages_of(sums, lg.team_info)),
    "player_vs_opponent": ("opponents", lambda sums, lg: players.opponent_averages_of(sums)),
    "team_shot_zones": ("zones", lambda sums, lg: shots.zones_of(sums)),
    "team_shot_distribution": ("distribution", lambda sums, lg: shots.distribution_of(sums)),
}

# Views with rows of single games: the facts they come from, and how.
BY_GAME = {
    "team_game_results": (BOX_SCORES, teams.team_game_results),
    "game_shot_zones": (SHOT_CHARTS, shots.game_shot_zones),
}


class StoredViews:
    """The stored views of one warehouse, kept under ``folder`` and named in ``database``.

    The warehouse holds the three fact tables and the player, team and team season dimensions.
    """

    def __init__(self, spark: SparkSession, warehouse: str, folder: str, database: str):
        self.spark, self.warehouse, self.folder, self.database = spark, warehouse, folder, database

    def _path(self, *names: object) -> str:
        return os.path.join(self.folder, *map(str, names))

    def version(self) -> int:
        """The last complete refresh; 0 before the first."""
        path = self._path("versions")
        return read_table(self.spark, path).agg(F.max("version")).first()[0] if table_exists(self.spark, path) else 0

    def _new_facts(self, name: str, version: int) -> DataFrame:
        """Stored rows of games that no refresh up to ``version`` has seen. Loads store a game's rows at once."""
        facts = read_table(self.spark, os.path.join(self.warehouse, name))
        if not version:
            return facts
        seen = [self._path("games", v, name) for v in range(1, version + 1)]
        return facts.join(self.spark.read.parquet(*seen), "game_id", "left_anti").select(*facts.columns)

    def refresh(self) -> dict[str, bool]:
        """Bring every view up to date with the stored facts and name it for all sessions.

        Returns whether each view could be refreshed. One that fails is logged and keeps its last state; the next
        refresh makes up for it. Rows of games that were already counted don't count again, so after repairs or corrections of
        stored games, start over with a new ``folder``.
        """
        version = self.version()
        new = {name: self._new_facts(name, version) for name in (BOX_SCORES, GAME_SUMMARY, SHOT_CHARTS)}
        added = {name: not facts.isEmpty() for name, facts in new.items()}
        if any(added.values()):
            self._add(new, version)
            version += 1
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self._path('names')}'")
        league = League.from_warehouse(self.spark, self.warehouse)
        return {name: self._publish(name, build, league, version) for name, build in league.published_views().items()}

    def _add(self, new: dict[str, DataFrame], version: int) -> None:
        """Write everything that belongs to the version after ``version``, and count it last."""
        games = {name: facts.select("game_id").distinct() for name, facts in new.items()}
        for name, sums in SUMS.items():
            old = read_table(self.spark, self._path("sums", version, name)) if version else None
            sums.merged(old, new[sums.facts]).write.mode("overwrite").parquet(self._path("sums", version + 1, name))
        for name, (facts, build) in BY_GAME.items():
            self._put_games(build(new[facts]), self._path("by_date", name))
        self._add_trailing(new[BOX_SCORES], version)
        for name, seen in games.items():
            seen.write.mode("overwrite").parquet(self._path("games", version + 1, name))
        self.spark.range(version + 1, version + 2).withColumnRenamed("id", "version").write.mode("append").parquet(self._path("versions"))

    def _put_games(self, rows: DataFrame, path: str) -> None:
        """Store rows by date, in the place of any that the same games have there."""
        if not table_exists(self.spark, path):
            append_rows(rows, path)
            return
        dates = [row[0] for row in rows.select("game_date").distinct().collect()]  # one row a date
        there = read_table(self.spark, path).filter(F.col("game_date").isin(dates))
        kept = there.join(rows.select("game_id").distinct(), "game_id", "left_anti")
        replace_partitions(rows.unionByName(kept), path, dates)

    def _add_trailing(self, lines: DataFrame, version: int) -> None:
        """Trailing means of the new lines. Where all of them are later than the ones before, the last few
        lines of each player are enough; otherwise later means change too, and all are worked out again."""
        columns = [*players.STINT, "game_date", "game_id", "pts", "reb", "ast"]
        lines = lines.select(*columns)
        path, before = self._path("by_date", "player_rolling_averages"), self._path("trails", version)
        first = lines.agg(F.min("game_date")).first()[0]
        known = lines.limit(0)
        if version:
            known = read_table(self.spark, before)
            last = known.agg(F.max("game_date")).first()[0]
            if first and last and first <= last:
                known, first = lines.limit(0), None
                lines = read_table(self.spark, os.path.join(self.warehouse, BOX_SCORES)).select(*columns)
        both = lines.unionByName(known)
        means = players.player_rolling_averages(both)
        self._put_games(means if first is None else means.filter(F.col("game_date") >= F.lit(first)), path)
        latest = Window.partitionBy("player_name").orderBy(F.desc("game_date"), F.desc("game_id"), F.desc("player_id"))
        trails = both.withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= TRAIL).drop("place")
        trails.write.mode("overwrite").parquet(self._path("trails", version + 1))

    def _publish(self, name: str, whole: Callable[[], DataFrame], league: League, version: int) -> bool:
        """Write the view, then point its name to what was written."""
        try:
            if name in SUMMED:
                sums, build = SUMMED[name]
                path = self._path("views", f"{name}-{uuid.uuid4().hex}")
                build(read_table(self.spark, self._path("sums", version, sums)), league).write.parquet(path)
            else:
                path = self._path("by_date", name)
            columns = ", ".join(f"`{column}`" for column in whole().columns)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT {columns} FROM parquet.`{path}`")
            return True
        except Exception:
            log.exception("view %s could not be refreshed", name)
            return False

    def row_counts(self) -> dict[str, int | None]:
        """The rows of every view, as a new session reads them by name; None for a view that can't be read."""
        session = self.spark.newSession()
        counts: dict[str, int | None] = {}
        for name in League.from_warehouse(session, self.warehouse).published_views():
            try:
                counts[name] = session.table(f"`{self.database}`.`{name}`").count()
            except Exception:
                log.exception("view %s can't be read", name)
                counts[name] = None
        return counts
