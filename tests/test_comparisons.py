"""Ratings, previews, similar players and the shot density map, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from courtlake.operators import ratings, similar
from courtlake.plans.league import League
from tests.conftest import data_dir
from tests.helpers import normalize


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(spark, request):
    return League.from_feeds(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def results(league):
    return league.league_team_game_results.collect()


def check_ratings(rows, games):
    """``games``: (team, opponent, margin), both ways. Solved directly, with one more equation for each group's mean."""
    teams = sorted({game[0] for game in games})
    group = {team: team for team in teams}
    for _ in teams:
        for a, b, _margin in games:
            group[a] = group[b] = min(group[a], group[b])
    left, right = [], []
    for team in teams:
        own = [game for game in games if game[0] == team]
        left.append([len(own) * (other == team) - sum(game[1] == other for game in own) for other in teams])
        right.append(sum(game[2] for game in own))
    for name in set(group.values()):
        left.append([float(group[team] == name) for team in teams])
        right.append(0)
    expected = np.linalg.lstsq(np.array(left, dtype=float), np.array(right, dtype=float), rcond=None)[0]
    assert sorted(row.team for row in rows) == teams
    for row in rows:
        own = [game for game in games if game[0] == row.team]
        assert row.games_played == len(own)
        assert math.isclose(row.avg_margin, sum(game[2] for game in own) / len(own), abs_tol=1e-9)
        assert abs(row.rating - expected[teams.index(row.team)]) < 1e-5
        assert abs(row.avg_margin + row.schedule_strength - row.rating) < 1e-9


def test_adjusted_ratings_of_the_league(league, results):
    games = [(r.team, r.opponent, r.team_pts - r.opponent_pts) for r in results if None not in (r.team_pts, r.opponent_pts)]
    check_ratings(league.opponent_adjusted_ratings.collect(), games)


def test_adjusted_ratings_of_pairs_halves_and_chains(spark):
    dice = random.Random(2)
    met = [("A", "B")] * 2 + [(f"L{i}", f"R{j}") for i in range(4) for j in range(4)] + [(f"X{i:02}", f"X{i + 1:02}") for i in range(40)]
    games = [(a, b, dice.randint(-30, 30)) for a, b in met]
    both = games + [(b, a, -margin) for a, b, margin in games]
    frame = spark.createDataFrame([(a, b, 100 + margin, 100) for a, b, margin in both], "team string, opponent string, team_pts long, opponent_pts long")
    check_ratings(ratings.opponent_adjusted_ratings(frame).collect(), both)
    assert ratings.opponent_adjusted_ratings(frame.limit(0)).collect() == []


def test_strength_is_carried_from_game_to_game(league, results):
    games = defaultdict(list)
    for row in results:
        games[row.game_id].append(row)
    sound = [sides for sides in games.values() if len(sides) == 2 and None not in (sides[0].team_pts, sides[1].team_pts)]
    rated, expected = defaultdict(lambda: 1500.0), {}
    for sides in sorted(sound, key=lambda sides: (min(side.game_date for side in sides), sides[0].game_id)):
        before = {side.team: rated[side.team] for side in sides}
        for side in sides:
            chance = 1 / (1 + 10 ** ((before[side.opponent] - before[side.team]) / 400))
            won = 0.5 + 0.5 * ((side.team_pts > side.opponent_pts) - (side.team_pts < side.opponent_pts))
            rated[side.team] = before[side.team] + 20 * (won - chance)
            expected[side.game_id, side.team] = (side.game_date, side.opponent, before[side.team], chance, rated[side.team])
    found = {(r.game_id, r.team): (r.game_date, r.opponent, r.rating_before, r.win_expectancy, r.rating_after) for r in league.strength_ratings.collect()}
    assert found.keys() == expected.keys() and expected
    for key, row in expected.items():
        assert found[key][:2] == row[:2] and np.allclose(found[key][2:], row[2:], atol=1e-7)


def test_previews_know_earlier_dates_only(league, results):
    polls = {}
    for row in league.feeds.scoreboard.collect():
        if row.gameId not in polls or row.seq > polls[row.gameId].seq:
            polls[row.gameId] = row
    codes = {row.team for row in league.team_info.collect()}
    expected = []
    for poll in polls.values():
        sides = (poll.homeTeamTricode, poll.awayTeamTricode)
        if sides[0] == sides[1] or not codes.issuperset(sides):
            continue
        for team, opponent, at_home in ((*sides, True), (*sides[::-1], False)):
            own = sorted((r for r in results if r.team == team and r.game_date < poll.game_date), key=lambda r: (r.game_date, r.game_id, r.opponent))
            won = [r.result == "W" for r in own]
            met = [r.result == "W" for r in own if r.opponent == opponent]
            scored, allowed = ([r[c] for r in own if r[c] is not None] for c in ("team_pts", "opponent_pts"))
            margin = None
            if scored and allowed:
                twice = 20 * (sum(scored) * len(allowed) - sum(allowed) * len(scored))
                size = len(scored) * len(allowed)
                margin = math.copysign((abs(twice) + size) // (2 * size) / 10, twice) + 0.0
            rest = (poll.game_date - own[-1].game_date).days if own else None
            expected.append((poll.game_date, poll.gameId, team, opponent, at_home, sum(won), len(own) - sum(won), sum(won[-5:]), margin, rest, len(met), sum(met)))
    found = league.match_previews.collect()
    assert normalize(found) == normalize(expected) and expected
    assert min(row.game_date for row in found) < dt.date(2025, 12, 1)


def check_neighbours(rows, pool, used, k):
    spread = {c: np.std([row[c] for row in pool]) for c in used}
    points = {(r.player_name, r.player_id, r.team): np.array([r[c] / spread[c] for c in used if spread[c]]) for r in pool}
    found = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        found[row.player_name, row.player_id, row.team].append(row)
    for own, point in points.items():
        distances = sorted(float(np.linalg.norm(point - other)) for key, other in points.items() if key[1] != own[1])
        listed = found[own]
        assert [row.rank for row in listed] == list(range(1, min(k, len(distances)) + 1))
        assert np.allclose([row.distance for row in listed], distances[:k])
        names = [(row.similar_player_name, row.similar_player_id, row.similar_team) for row in listed]
        assert len(set(names)) == len(names) and all(name[1] != own[1] for name in names)
        assert np.allclose([np.linalg.norm(point - points[name]) for name in names], distances[: len(names)])


def test_similar_players_are_the_nearest(league, monkeypatch):
    monkeypatch.setattr(similar, "CELL", 20)
    codes = {row.team for row in league.team_info.collect()}
    pool = [r for r in league.player_averages.collect() if r.games_played >= 10 and r.team in codes and None not in [r[c] for c in similar.STATS]]
    check_neighbours(league.similar_players.collect(), pool, similar.STATS, 5)


def test_similar_players_with_equal_averages(spark, monkeypatch):
    monkeypatch.setattr(similar, "CELL", 5)
    rows = [(f"p{i % 40}", i % 40, f"T{i}", 20, 1.0 * (i % 3 if i > 60 else 0), 2.0, 0.5, 0.1 * (i % 2), 0.0) for i in range(90)]
    frame = spark.createDataFrame(rows, "player_name string, player_id long, team string, games_played long, pts double, reb double, ast double, stl double, blk double")
    info = frame.select("team").distinct()
    check_neighbours(similar.similar_players(frame, info, k=3).collect(), frame.collect(), ["pts", "stl"], 3)
    assert similar.similar_players(frame.limit(0), info).collect() == []


def test_squares_add_up_at_every_zoom_level(league):
    own, everyone = defaultdict(Counter), defaultdict(Counter)
    for shot in league.shot_charts.collect():
        for level, side in enumerate((160, 80, 40, 20, 10)):
            square = (level, shot.loc_x // side, shot.loc_y // side)
            for counts in (own[shot.player_id, *square], everyone[square]):
                counts.update(attempts=1, makes=int(shot.shot_made == 1))
    expected = [(*key, n["attempts"], n["makes"], everyone[key[1:]]["attempts"], everyone[key[1:]]["makes"]) for key, n in own.items()]
    assert normalize(league.shot_density_map.collect()) == normalize(expected)
