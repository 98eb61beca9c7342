"""Report parameters: selections, filters and small-input rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtlake.operators import reports
from courtlake.plans.league import League
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def league(spark):
    return League.from_feeds(spark, data_dir("sf0.01"))


def test_compare_players_needs_two_names(league):
    names = [r.player_name for r in league.primary_player_averages.filter("player_name is not null")
             .orderBy("player_name").limit(3).collect()]
    args = (league.primary_player_averages, league.primary_player_advanced, league.primary_player_consistency)
    assert reports.compare_players(*args, names[:1]).count() == 0
    got = reports.compare_players(*args, names + ["Nobody Atall"])
    assert sorted(r.player_name for r in got.collect()) == sorted(names)


def test_shot_filters(league):
    shots = league.shot_charts
    pid = shots.groupBy("player_id").count().orderBy(F.desc("count"), "player_id").first().player_id
    month = reports.shot_facets(shots, [pid]).filter("facet = 'month'").orderBy("value").first().value
    everything = reports.player_shots(shots, [pid])
    made = reports.player_shots(shots, [pid], view="Made")
    missed = reports.player_shots(shots, [pid], view="Missed")
    assert made.count() + missed.count() == everything.count()
    in_month = reports.player_shots(shots, [pid], months=[month])
    assert 0 < in_month.count() < everything.count()
    summary = reports.shot_summary(shots, [pid], months=[month]).first()
    assert summary.attempts == in_month.count()
    assert summary.makes + summary.misses == summary.attempts
    zone = reports.zone_breakdown(shots, [pid], zones=["Mid-Range"]).collect()
    assert all(z.shot_zone_basic == "Mid-Range" and z.bar_pct == 100 for z in zone)
    dates = [r.game_date for r in everything.collect()]
    assert dates == sorted(dates)


def test_shot_summary_lists_players_without_shots(league):
    got = reports.shot_summary(league.shot_charts, [-1]).collect()
    assert [(r.player_id, r.attempts, r.makes, r.misses, r.fg_pct) for r in got] == [(-1, 0, 0, 0, 0.0)]


def test_bad_view_is_rejected(league):
    with pytest.raises(ValueError):
        reports.player_shots(league.shot_charts, [1], view="Sometimes")


def test_conference_filter_and_order(league):
    both = reports.conference_standings(league.standings).collect()
    east = reports.conference_standings(league.standings, "East").collect()
    assert all(r.conference == "East" for r in east)
    assert len(east) == sum(r.conference == "East" for r in both)
    keys = [(r.conference, r.playoffrank) for r in both]
    assert keys == sorted(keys, key=lambda k: (k[0] is None, k[0] or "", k[1] is None, k[1] or 0))


def test_pairs_and_head_to_head_law(spark, league):
    tvt = league.team_vs_team
    pairs = reports.pairs_frame(spark, [(r.team_a, r.team_b) for r in league.league_matchups.limit(2).collect()])
    h2h = reports.head_to_head(tvt, league.team_info, pairs).collect()
    assert len(h2h) == 2
    full = {(r.team, r.opponent): r for r in tvt.collect()}
    ties = league.team_game_results.filter("team_pts = opponent_pts").groupBy("team", "opponent").count()
    tied = {(r.team, r.opponent): r["count"] for r in ties.collect()}
    for (a, b), r in full.items():
        back = full[(b, a)]
        assert back.games_played == r.games_played
        assert back.avg_point_diff == -r.avg_point_diff
        assert back.wins == r.losses - tied.get((a, b), 0)


def test_rating_comparison_needs_both_sides(spark, league):
    pairs = reports.pairs_frame(spark, [("SRX", "WTF"), ("SRX", "NOPE")])
    got = reports.compare_team_ratings(league.team_season, league.team_records, league.team_info, pairs)
    counts = {(r.team_a, r.team_b): r["count"] for r in got.groupBy("team_a", "team_b").count().collect()}
    assert counts == {("SRX", "WTF"): 8}


def test_leaders_respect_min_games(league):
    assert reports.stat_leaders(league.primary_player_averages, min_games=10**6).count() == 0
    board = reports.leaderboards(league.primary_player_averages, k=3, min_games=1)
    per_stat = {r.stat: r["count"] for r in board.groupBy("stat").count().collect()}
    assert set(per_stat) == {"pts", "reb", "ast", "fg3m", "stl", "blk"}
    assert all(v == 3 for v in per_stat.values())


def test_home_and_road_split_the_record(league):
    from courtlake.operators import teams as team_views

    split = team_views.home_road_records(
        league.team_game_results, team_views.game_sides(league.feeds.scoreboard), league.team_info
    )
    records = {r.team: r for r in league.team_records.collect()}
    rows = split.collect()
    assert rows
    for r in rows:
        whole = records[r.team]
        assert r.home_wins + r.road_wins <= whole.wins
        assert r.home_losses + r.road_losses <= whole.losses
        assert r.home_record == f"{r.home_wins}-{r.home_losses}"


def test_standings_without_record_column(spark, league):
    thin = league.standings.drop("record", "l10")
    got = reports.conference_standings(thin).collect()
    assert got and all(r.record is None and r.wins is None and r.losses is None for r in got)
