"""The cleaned tables and views of one league, derived lazily.

``League.from_feeds`` derives the base tables from a landing root with the
loaders in ``courtlake.operators.loading``; ``League.from_warehouse`` reads the
tables a load job stored.  Either way every view is a lazy DataFrame, so a
caller that filters or projects a view gets that pushed into the plan.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from courtlake.operators import absences, audit, forecast, loading, players, previews, projections, ratings, reports, seasons, shots, similar, teams
from courtlake.sources.feeds import Feeds
from courtlake.sources.tables import read_table

# Stored table names.
BOX_SCORES = "box_scores"
GAME_SUMMARY = "game_summary"
SHOT_CHARTS = "shot_charts"
PLAYER_INFO = "player_info"
TEAM_INFO = "team_info"
TEAM_SEASON = "team_advanced_season"
STANDINGS = "league_standings"


class League:
    """Base tables plus every view and report built from them."""

    def __init__(
        self,
        spark: SparkSession,
        *,
        feeds: Feeds | None = None,
        warehouse: str | None = None,
        season: str = loading.SEASON,
        headshot_prefix: str = loading.HEADSHOT_PREFIX,
        logo_prefix: str = loading.LOGO_PREFIX,
    ):
        self.spark = spark
        self.feeds = feeds
        self.warehouse = warehouse
        self.season = season
        self.headshot_prefix = headshot_prefix
        self.logo_prefix = logo_prefix

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str, **kwargs) -> League:
        return cls(spark, feeds=Feeds(spark, root), **kwargs)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse: str, root: str | None = None, **kwargs) -> League:
        feeds = Feeds(spark, root) if root is not None else None
        return cls(spark, feeds=feeds, warehouse=warehouse, **kwargs)

    def persist(self) -> League:
        """Keep the derived base tables (memory, spilling to disk) for callers
        that build many reports in one session, such as a dashboard server.
        Lost blocks are recomputed from the feeds.  Call ``unpersist`` when
        done."""
        from pyspark import StorageLevel

        for name in ("box_scores", "game_summary", "shot_charts", "player_info", "team_info"):
            setattr(self, name, getattr(self, name).persist(StorageLevel.MEMORY_AND_DISK))
        return self

    def unpersist(self) -> None:
        for name in ("box_scores", "game_summary", "shot_charts", "player_info", "team_info"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    def _stored(self, name: str) -> DataFrame:
        return read_table(self.spark, os.path.join(self.warehouse, name))

    # -- base tables -------------------------------------------------------

    @cached_property
    def box_scores(self) -> DataFrame:
        if self.warehouse:
            return self._stored(BOX_SCORES).select(*loading.BOX_COLUMNS)
        return loading.load_box_scores(self.feeds.box, self.feeds.scoreboard)

    @cached_property
    def game_summary(self) -> DataFrame:
        if self.warehouse:
            return self._stored(GAME_SUMMARY).select(
                "game_id", "game_date", "team", *loading.SUMMARY_RENAMES.values()
            )
        return loading.load_game_summaries(self.feeds.summary, self.feeds.scoreboard)

    @cached_property
    def game_summary_extended(self) -> DataFrame:
        return loading.load_game_summaries_extended(
            self.game_summary, self.feeds.game_info, self.feeds.line_score
        )

    @cached_property
    def team_info(self) -> DataFrame:
        if self.warehouse:
            return self._stored(TEAM_INFO)
        return loading.build_team_info(self.feeds.team_directory, self.logo_prefix)

    @cached_property
    def game_teams(self) -> DataFrame:
        return loading.game_teams(self.box_scores, self.team_info)

    @cached_property
    def shot_charts(self) -> DataFrame:
        if self.warehouse:
            return self._stored(SHOT_CHARTS).select(*loading.SHOT_COLUMNS)
        return loading.load_shot_charts(self.feeds.shots, self.game_teams)

    @cached_property
    def player_info(self) -> DataFrame:
        if self.warehouse:
            return self._stored(PLAYER_INFO)
        return loading.build_player_info(self.box_scores, self.feeds.bio, self.headshot_prefix)

    @cached_property
    def team_season(self) -> DataFrame:
        if self.warehouse:
            return self._stored(TEAM_SEASON)
        return loading.build_team_season(self.feeds.team_season, self.season)

    @cached_property
    def standings(self) -> DataFrame:
        if self.warehouse:
            return self._stored(STANDINGS)
        return loading.refresh_standings(self.feeds.standings, self.season)

    @cached_property
    def completed_games(self) -> DataFrame:
        return loading.completed_games(self.feeds.scoreboard)

    # -- views -------------------------------------------------------------

    @cached_property
    def team_game_results(self) -> DataFrame:
        return teams.team_game_results(self.box_scores)

    @cached_property
    def league_team_game_results(self) -> DataFrame:
        return teams.league_team_game_results(self.team_game_results, self.team_info)

    @cached_property
    def player_averages(self) -> DataFrame:
        return players.player_averages(self.box_scores, self.player_info, self.team_info)

    @cached_property
    def player_advanced_stats(self) -> DataFrame:
        return players.player_advanced_stats(
            self.box_scores, self.player_info, self.team_info, self.team_season
        )

    @cached_property
    def player_efficiency(self) -> DataFrame:
        return players.player_efficiency(self.player_averages)

    def player_consistency(self, min_games: int = 10) -> DataFrame:
        return players.player_consistency(self.box_scores, min_games)

    @cached_property
    def player_season_highs(self) -> DataFrame:
        return players.player_season_highs(self.box_scores)

    @cached_property
    def player_vs_opponent(self) -> DataFrame:
        return players.player_vs_opponent(self.box_scores, self.team_game_results)

    @cached_property
    def player_rolling_averages(self) -> DataFrame:
        return players.player_rolling_averages(self.box_scores)

    @cached_property
    def team_records(self) -> DataFrame:
        return teams.team_records(self.team_game_results, self.team_info)

    @cached_property
    def team_monthly_stats(self) -> DataFrame:
        return teams.team_monthly_stats(self.team_game_results, self.team_info)

    @cached_property
    def team_vs_team(self) -> DataFrame:
        return teams.team_vs_team(self.team_game_results, self.team_info)

    @cached_property
    def team_advanced_stats(self) -> DataFrame:
        return teams.team_advanced_stats(self.game_summary, self.team_info)

    @cached_property
    def team_attendance_stats(self) -> DataFrame:
        return teams.team_attendance_stats(self.game_summary_extended, self.team_info)

    @cached_property
    def team_shot_zones(self) -> DataFrame:
        return shots.team_shot_zones(self.shot_charts)

    @cached_property
    def team_shot_distribution(self) -> DataFrame:
        return shots.team_shot_distribution(self.shot_charts)

    @cached_property
    def game_shot_zones(self) -> DataFrame:
        return shots.game_shot_zones(self.shot_charts)

    @cached_property
    def shot_quality(self) -> DataFrame:
        return shots.shot_quality(self.shot_charts)

    @cached_property
    def shot_density_map(self) -> DataFrame:
        return shots.shot_density_map(self.shot_charts)

    @cached_property
    def match_previews(self) -> DataFrame:
        return previews.match_previews(self.feeds.scoreboard, self.league_team_game_results, self.team_info)

    @cached_property
    def opponent_adjusted_ratings(self) -> DataFrame:
        return ratings.opponent_adjusted_ratings(self.league_team_game_results)

    @cached_property
    def strength_ratings(self) -> DataFrame:
        return ratings.strength_ratings(self.league_team_game_results)

    @cached_property
    def similar_players(self) -> DataFrame:
        return similar.similar_players(self.player_averages, self.team_info)

    @cached_property
    def player_absences(self) -> DataFrame:
        return absences.player_absences(self.box_scores, self.league_team_game_results)

    @cached_property
    def reconcile_scoring(self) -> DataFrame:
        return audit.reconcile_scoring(self.box_scores, self.shot_charts, self.feeds.box)

    # -- several seasons ---------------------------------------------------

    @cached_property
    def player_projections(self) -> DataFrame:
        return projections.player_projections(self.box_scores, seasons.past_lines(self.box_scores, self.feeds.past_box))

    @cached_property
    def all_season_lines(self) -> DataFrame:
        return seasons.all_season_lines(self.box_scores, self.feeds.past_box, self.feeds.schedule)

    @cached_property
    def player_careers(self) -> DataFrame:
        return seasons.player_careers(self.all_season_lines)

    @cached_property
    def standings_history(self) -> DataFrame:
        return seasons.standings_history(self.league_team_game_results, self.feeds.schedule, self.team_info)

    def season_forecast(self, day: dt.date, spots: int = 8) -> DataFrame:
        return forecast.season_forecast(self.league_team_game_results, self.feeds.schedule, self.team_info, self.season, day, spots)

    # -- primary stints ----------------------------------------------------

    @cached_property
    def primary_player_averages(self) -> DataFrame:
        return reports.primary_by_games(self.player_averages, self.team_info)

    @cached_property
    def primary_player_advanced(self) -> DataFrame:
        return reports.primary_player_advanced(self.player_advanced_stats, self.team_info)

    @cached_property
    def primary_player_consistency(self) -> DataFrame:
        return reports.primary_by_games(self.player_consistency(), self.team_info)

    @cached_property
    def primary_player_highs(self) -> DataFrame:
        return reports.primary_by_high_points(self.player_season_highs, self.team_info)

    @cached_property
    def league_matchups(self) -> DataFrame:
        return reports.league_matchups(self.team_game_results, self.team_info)

    # -- the published views, in dependency order ---------------------------

    def published_views(self) -> dict[str, object]:
        """Builders of the fourteen views published for SQL use, in
        dependency order (each returns a lazy DataFrame)."""
        return {
            "player_averages": lambda: self.player_averages,
            "player_advanced_stats": lambda: self.player_advanced_stats,
            "player_consistency": lambda: self.player_consistency(),
            "player_season_highs": lambda: self.player_season_highs,
            "team_game_results": lambda: self.team_game_results,
            "team_records": lambda: self.team_records,
            "team_monthly_stats": lambda: self.team_monthly_stats,
            "team_vs_team": lambda: self.team_vs_team,
            "team_advanced_stats": lambda: self.team_advanced_stats,
            "player_vs_opponent": lambda: self.player_vs_opponent,
            "player_rolling_averages": lambda: self.player_rolling_averages,
            "team_shot_zones": lambda: self.team_shot_zones,
            "team_shot_distribution": lambda: self.team_shot_distribution,
            "game_shot_zones": lambda: self.game_shot_zones,
        }
