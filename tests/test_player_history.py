"""Percentiles, projections, absences and scoring gaps, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from courtlake.operators.absences import player_absences
from courtlake.operators.percentiles import player_percentiles
from courtlake.operators.projections import player_projections
from courtlake.plans import landed
from courtlake.plans.league import League
from courtlake.plans.season_summaries import SeasonSummaries
from tests.conftest import data_dir
from tests.helpers import normalize
from tests.test_seasons import rounded


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def league(spark, folder):
    return League.from_feeds(spark, folder)


def test_percentiles(spark, folder, league):
    values = defaultdict(list)
    for r in league.all_season_lines.collect():
        if r.stage == "Regular Season" and r.season is not None:
            for stat in ("pts", "reb", "ast"):
                if r[stat] is not None:
                    for season in (r.season, "Career"):
                        for player in (r.player_id, None):
                            values[season, player, stat].append(r[stat])

    def at(found, share):
        return sorted(found)[-(-len(found) * share // 100) - 1]

    expected = [(*key, len(found), *[at(found, p) for p in (10, 25, 50, 75, 90)]) for key, found in values.items()]
    assert normalize(landed.player_percentiles(spark, folder).collect()) == normalize(expected)


def test_seasons_added_one_by_one_or_again_give_the_same_percentiles(spark, league, scratch):
    lines = league.all_season_lines
    names = sorted(r[0] for r in lines.select("season").distinct().collect() if r[0])
    whole, parts = SeasonSummaries(spark, scratch + "/whole"), SeasonSummaries(spark, scratch + "/parts")
    whole.add(lines)
    parts.add(lines.filter(F.col("season") == names[-1]).limit(5))  # the season as it was after a few lines
    for season in reversed(names):
        parts.add(lines.filter(F.col("season") == season))
    assert len(names) > 1
    assert normalize(player_percentiles(parts.read()).collect()) == normalize(player_percentiles(whole.read()).collect())


def test_absences(league):
    lines, names, having = defaultdict(list), {}, set()
    for r in sorted(league.box_scores.collect(), key=lambda r: (r.game_date, r.game_id)):
        lines[r.player_id].append((r.game_date, r.game_id, r.team))
        names[r.player_id, r.team] = r.player_name
        having.add((r.player_id, r.game_id, r.team))
    found = defaultdict(lambda: ([], []))
    for g in league.league_team_game_results.collect():
        for player, own in lines.items():
            team = next((t for date, game, t in reversed(own) if (date, game) <= (g.game_date, g.game_id)), None)
            if team == g.team:
                found[player, team][(player, g.game_id, team) not in having].append(g)

    def side(games):
        scored, allowed = ([g[c] for g in games if g[c] is not None] for c in ("team_pts", "opponent_pts"))
        margin = None
        if scored and allowed:
            exact = Fraction(sum(scored), len(scored)) - Fraction(sum(allowed), len(allowed))
            margin = rounded([abs(exact)], 1) * (1 if exact >= 0 else -1)
        return len(games), sum(g.result == "W" for g in games), margin

    expected = [(*key, names[key], *side(played), *side(missed)) for key, (played, missed) in found.items()]
    assert any(missed for _, missed in found.values())
    assert normalize(league.player_absences.collect()) == normalize(expected)


def test_absences_after_a_trade_and_back(spark):
    """A player with games for A, then B, then A again; A plays every day, B every other day."""
    days = [dt.date(2026, 1, d) for d in range(1, 9)]
    played = {0: "A", 1: "A", 3: "B", 6: "A"}
    box = spark.createDataFrame([(7, team, days[d], f"{team}{d}", "P") for d, team in played.items()],
                                "player_id long, team string, game_date date, game_id string, player_name string")
    games = [("A", d, 100 + d, 100) for d in range(8)] + [("B", d, 90, 100) for d in (1, 3, 5, 7)]
    results = spark.createDataFrame([(t, days[d], f"{t}{d}", own, other, "W" if own > other else "L") for t, d, own, other in games],
                                    "team string, game_date date, game_id string, team_pts long, opponent_pts long, result string")
    rows = {r.team: tuple(r)[3:] for r in player_absences(box, results).collect()}
    # A: played days 0, 1 and 6, missed 2 and 7 and (before B's game of the same day) 3; B: played 3, missed 5.
    assert rows["A"] == (3, 2, 2.3, 3, 3, 4.0)
    assert rows["B"] == (1, 0, -10.0, 1, 0, -10.0)


def test_scoring_gaps(league):
    def scoring(lines):
        names = ("fga", "fgm", "fg3a", "fg3m")
        return {**{x: sum(r[x] or 0 for r in lines) for x in names}, "field_points": sum((r.pts or 0) - (r.ftm or 0) for r in lines)}

    loaded, charts, landed_lines = defaultdict(list), defaultdict(list), {}
    for r in league.box_scores.collect():
        loaded[r.game_id, r.team].append(r)
    for r in league.shot_charts.collect():
        charts[r.game_id, r.team].append(r)
    for r in league.feeds.box.orderBy("seq").collect():
        landed_lines.setdefault((r.gameId, r.teamTricode, r.personId), r)
    there = {(game, r.player_id) for (game, _), lines in loaded.items() for r in lines}
    dropped = defaultdict(lambda: defaultdict(int))
    for (game, team, player), r in landed_lines.items():
        if (game, player) not in there:
            values = (r.fieldGoalsAttempted, r.fieldGoalsMade, r.threePointersAttempted, r.threePointersMade)
            for stat, value in zip(("fga", "fgm", "fg3a", "fg3m"), values):
                dropped[game, team][stat] += value or 0
            dropped[game, team]["field_points"] += (r.points or 0) - (r.freeThrowsMade or 0)
    expected = []
    for key in loaded.keys() & charts.keys():
        threes = [r for r in charts[key] if r.shot_type == "3PT Field Goal"]
        made, made3 = (sum(r.shot_made == 1 for r in shots) for shots in (charts[key], threes))
        chart = {"fga": len(charts[key]), "fgm": made, "fg3a": len(threes), "fg3m": made3, "field_points": 2 * made + made3}
        for stat, value in scoring(loaded[key]).items():
            if value != chart[stat]:
                expected.append((min(r.game_date for r in loaded[key]), *key, stat, value, chart[stat], dropped[key][stat]))
    assert expected
    assert normalize(league.reconcile_scoring.collect()) == normalize(expected)


def test_projections_are_better_than_plain_means(spark):
    rows = League.from_feeds(spark, data_dir("sf0.01")).player_projections.collect()
    assert len(rows) >= 4000
    first = min(r.game_date for r in rows)
    for stat in ("pts", "reb", "ast"):
        assert all(r[f"projected_{stat}"] >= 0 for r in rows)
        own, everyone = defaultdict(list), []
        errors = plain = 0.0
        by_date = defaultdict(list)
        for r in rows:
            if r[stat] is not None:
                by_date[r.game_date].append(r)
        for date in sorted(by_date):
            for r in by_date[date] if date > first else []:
                known = own[r.player_id] or everyone
                errors += (r[stat] - r[f"projected_{stat}"]) ** 2
                plain += (r[stat] - sum(known) / len(known)) ** 2
            for r in by_date[date]:
                own[r.player_id].append(r[stat])
                everyone.append(r[stat])
        assert errors <= 0.99 * plain


def test_projections_use_earlier_dates_only(league):
    current = league.box_scores
    past = current.limit(0)
    dates = sorted(r[0] for r in current.select("game_date").distinct().collect())
    middle = dates[len(dates) // 2]
    changed = current.withColumn("pts", F.when(F.col("game_date") >= middle, 99).otherwise(F.col("pts")))
    key = ["game_id", "player_id", "projected_pts", "projected_reb", "projected_ast"]
    before, after = (player_projections(x, past).filter(F.col("game_date") <= middle).select(*key) for x in (current, changed))
    assert normalize(before.collect()) == normalize(after.collect())
