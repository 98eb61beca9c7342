"""Careers, standings over time, feeds that never landed and shot quality, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from courtlake.plans import loads
from courtlake.plans.league import League
from courtlake.operators import audit, shots
from tests.conftest import data_dir
from tests.helpers import normalize


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(spark, request):
    return League.from_feeds(spark, data_dir(request.param))


@pytest.fixture(scope="module")
def lines(league):
    return league.all_season_lines.collect()


def stages(league):
    last = {}
    for r in league.feeds.schedule.collect():
        if r.game_id not in last or r.seq > last[r.game_id].seq:
            last[r.game_id] = r
    return last


def rounded(values, digits):
    if not values:
        return None
    mean = sum(Fraction(str(v)) for v in values) / len(values)
    return math.floor(mean * 10**digits + Fraction(1, 2)) / 10**digits


def test_all_seasons_keep_current_lines_and_label_every_game(league, lines):
    current = normalize(league.box_scores.collect())
    games = {r.game_id for r in league.box_scores.select("game_id").distinct().collect()}
    assert normalize([r[3:] for r in lines if r.game_id in games]) == current
    assert len({(r.game_id, r.player_id) for r in lines}) == len(lines) > len(current)
    last = stages(league)
    for r in lines:
        entry = last.get(r.game_id)
        assert (r.season, r.competition, r.stage) == ((entry.season, entry.competition, entry.stage) if entry else (None,) * 3)


def test_loading_all_seasons_again_adds_nothing(spark, scratch):
    first = normalize(loads.load_all_seasons(spark, data_dir("sf0.001"), scratch).collect())
    again = normalize(loads.load_all_seasons(spark, data_dir("sf0.001"), scratch).collect())
    assert first == again == normalize(League.from_feeds(spark, data_dir("sf0.001")).all_season_lines.collect())


def test_careers(league, lines):
    groups, latest = defaultdict(list), {}
    for r in lines:
        if r.stage == "Regular Season" and r.season is not None:
            groups[r.player_id, r.season].append(r)
            groups[r.player_id, "Career"].append(r)
            latest[r.player_id] = max(latest.get(r.player_id, ()), (r.game_date, r.game_id, r.player_name), key=lambda x: x[:2])

    def row(player, season, found):
        def of(name):
            return [r[name] for r in found if r[name] is not None]

        return (
            player, season, latest[player][2], len({r.team for r in found}), len(found),
            *[sum(of(x)) if of(x) else None for x in ("pts", "reb", "ast")], max(of("pts"), default=None),
            *[rounded(of(x), 1) for x in ("min", "pts", "reb", "ast")], *[rounded(of(x), 3) for x in ("fg_pct", "fg3_pct", "ft_pct")],
        )

    assert normalize(league.player_careers.collect()) == normalize([row(*key, found) for key, found in groups.items()])


def test_standings_history(league):
    last = stages(league)
    conference = {r.team: r.conference for r in league.team_info.collect()}
    games = defaultdict(list)
    for r in league.league_team_game_results.collect():
        if r.game_id in last and last[r.game_id].stage == "Regular Season":
            games[r.team].append((r.game_date, r.game_id, r.opponent, r.result))
    expected = []
    for name in set(conference.values()):
        teams = [t for t in conference if conference[t] == name]
        for date in {g[0] for t in teams for g in games[t]}:
            sofar = {t: "".join(g[3] for g in sorted(games[t]) if g[0] <= date) for t in teams}
            share = {t: Fraction(s.count("W"), len(s)) if s else -1 for t, s in sofar.items()}
            most = max(s.count("W") - s.count("L") for s in sofar.values())
            for t, s in sofar.items():
                wins, losses = s.count("W"), s.count("L")
                run = len(s) - len(s.rstrip(s[-1])) if s else 0
                expected.append((
                    name, date, t, 1 + sum(x > share[t] for x in share.values()), wins, losses,
                    rounded([1] * wins + [0] * losses, 3), (most - wins + losses) / 2,
                    f"{s[-10:].count('W')}-{s[-10:].count('L')}", run if s.endswith("W") else -run,
                ))
    assert expected
    assert normalize(league.standings_history.collect()) == normalize(expected)


def test_refetch_list(league):
    feeds = league.feeds
    polls = {}
    for r in feeds.scoreboard.filter("gameStatus = 3").collect():
        if r.gameId not in polls or r.seq < polls[r.gameId].seq:
            polls[r.gameId] = r
    box, summary = ({(r.gameId, r.teamTricode) for r in feed.collect()} for feed in (feeds.box, feeds.summary))
    shot = {(r.game_id, r.team_id) for r in feeds.shots.collect()}
    ids = {r.team: r.team_id for r in feeds.team_directory.collect()}
    expected = []
    for game, poll in polls.items():
        for team in {poll.homeTeamTricode, poll.awayTeamTricode} - {None}:
            missing = [(game, team) not in box, (game, team) not in summary, team in ids and (game, ids[team]) not in shot]
            expected += [(poll.game_date, game, team, name) for name, gone in zip(("box_scores", "game_summary", "shot_charts"), missing) if gone]
    found = audit.refetch_list(feeds.scoreboard, feeds.box, feeds.summary, feeds.shots, feeds.team_directory)
    assert normalize(found.collect()) == normalize(expected)


def test_shot_quality_learns_from_other_games_only(spark):
    charts = League.from_feeds(spark, data_dir("sf0.01")).shot_charts.persist()
    rows = shots.shot_quality(charts).collect()
    assert len(rows) == charts.count()
    mean = sum(r.shot_made for r in rows) / len(rows)
    loss = -sum(math.log(r.make_probability if r.shot_made else 1 - r.make_probability) for r in rows) / len(rows)
    assert loss <= -mean * math.log(mean) - (1 - mean) * math.log(1 - mean) - 0.01
    assert abs(sum(r.make_probability for r in rows) / len(rows) - mean) < 0.02

    game = min(r.game_id for r in rows)
    turned = charts.withColumn("shot_made", F.when(F.col("game_id") == game, 1 - F.col("shot_made")).otherwise(F.col("shot_made")))
    before = {r[:7]: r.make_probability for r in rows if r.game_id == game}
    after = {r[:7]: r.make_probability for r in shots.shot_quality(turned).filter(F.col("game_id") == game).collect()}
    assert before == pytest.approx(after)
    charts.unpersist()
