"""The season forecast against all possible endings of a small league, and against its laws on landed games."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pytest

from courtlake.operators.forecast import season_forecast
from courtlake.operators.ratings import strength_ratings
from courtlake.plans import landed
from courtlake.plans.league import League
from tests.conftest import data_dir

DAY = dt.date(2026, 1, 2)


def test_chances_equal_those_of_all_endings(spark):
    """Three teams in one conference and two in another, of which E never plays."""
    ids = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5}
    conferences = {"A": "East", "B": "East", "C": "East", "D": "West", "E": "West"}
    team_info = spark.createDataFrame([(t, i, conferences[t]) for t, i in ids.items()], "team string, team_id long, conference string")
    played = [("g1", "A", "B", 110, 100), ("g2", "C", "D", 90, 95)]
    later = ("g3", "B", "C", 120, 80)  # after the day, so still open
    sides = [row for g, a, b, x, y in [*played, later] for row in ((g, a, b, x, y), (g, b, a, y, x))]
    results = spark.createDataFrame(
        [(g, dt.date(2026, 1, int(g[1])) if g != "g2" else DAY, t, o, x, y, "W" if x > y else "L") for g, t, o, x, y in sides],
        "game_id string, game_date date, team string, opponent string, team_pts long, opponent_pts long, result string",
    )
    opened = [("g3", "B", "C"), ("g4", "A", "B"), ("g5", "C", "A"), ("g6", "D", "A"), ("g7", "B", "C")]
    listed = [(g, a, b) for g, a, b, *_ in played] + opened
    rows = [(i, g, "S", "Regular Season", ids[a], ids[b]) for i, (g, a, b) in enumerate(listed)]
    rows += [(50, "g8", "S", "Regular Season", 1, 2), (51, "g8", "S", "Cup", 1, 2), (52, "g9", "S", "Regular Season", 1, 99)]
    schedule = spark.createDataFrame(rows, "seq long, game_id string, season string, stage string, home_team_id long, away_team_id long")

    rating = {t: 1500.0 for t in ids}
    for r in strength_ratings(results.filter(results.game_date <= DAY)).collect():
        rating[r.team] = r.rating_after
    first, playoff, expected = Counter(), Counter(), Counter({"A": 1, "D": 1})
    total = Counter(t for _, a, b in listed for t in (a, b))
    for outcome in product((0, 1), repeat=len(opened)):
        chance, wins = 1.0, Counter({"A": 1, "D": 1})
        for home_won, (_, a, b) in zip(outcome, opened):
            p = 1 / (1 + 10 ** ((rating[b] - rating[a]) / 400))
            chance *= p if home_won else 1 - p
            wins[a if home_won else b] += 1
        for t in ids:
            expected[t] += chance * (wins[t] - (t in "AD"))
            others = [wins[o] / max(total[o], 1) for o in ids if o != t and conferences[o] == conferences[t]]
            own = wins[t] / max(total[t], 1)
            above, level = sum(x > own for x in others), sum(x == own for x in others)
            for spots, chances in ((1, first), (2, playoff)):
                chances[t] += chance * min(max((spots - above) / (level + 1), 0), 1)
    found = {r.team: r for r in season_forecast(results, schedule, team_info, "S", DAY, 2).collect()}
    assert {t: (r.wins, r.losses, r.games_left) for t, r in found.items()} == {"A": (1, 0, 3), "B": (0, 1, 3), "C": (0, 1, 3), "D": (1, 0, 1), "E": (0, 0, 0)}
    for t, r in found.items():
        assert (r.rating, r.expected_wins) == pytest.approx((rating[t], expected[t]))
        assert (r.first_chance, r.playoff_chance) == pytest.approx((first[t], playoff[t]), abs=0.02)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_forecast_of_landed_games(spark, name):
    rows = landed.season_forecast(spark, data_dir(name)).collect()
    league = League.from_feeds(spark, data_dir(name))
    assert {r.team for r in rows} == {r.team for r in league.team_info.collect()}
    groups = defaultdict(list)
    for r in rows:
        groups[r.conference].append(r)
        assert r.wins <= r.expected_wins <= r.wins + r.games_left
    for teams in groups.values():
        assert sum(r.first_chance for r in teams) == pytest.approx(1)
        assert sum(r.playoff_chance for r in teams) == pytest.approx(min(8, len(teams)))
