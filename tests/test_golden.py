"""A worked example with hand-computed results.

The feed rows below are invented for this test: two teams, two players, two
games, one bio each and a season rating row.
"""

from __future__ import annotations

import datetime as dt

import pytest

from courtlake.functions.text import record_part
from courtlake.operators import loading, players, reports, teams
from courtlake.operators import shots as shot_views
from courtlake.sources import schemas

D1, D2 = dt.date(2025, 10, 22), dt.date(2025, 11, 2)
TS = dt.datetime(2025, 11, 3, 6, 0, tzinfo=dt.timezone.utc)


def box_row(seq, date, game, team, pid, first, family, minutes, pts, reb, ast, stl, blk, tov,
            fgm, fga, fg_pct, fg3m, fg3a, ftm, fta):
    return (seq, date, game, team, pid, first, family, "", minutes, pts, reb, ast, stl, blk, tov,
            fgm, fga, fg_pct, fg3m, fg3a, 0.0, ftm, fta, 0.0, TS)


@pytest.fixture(scope="module")
def tables(spark):
    box = spark.createDataFrame(
        [
            box_row(1, D1, "0000000001", "AAA", 1, "Ann", "One", "30:00", 20, 5, 4, 1, 0, 2, 8, 16, 0.5, 2, 5, 2, 4),
            box_row(2, D1, "0000000001", "BBB", 2, "Bo", "Two", "24:30", 15, 7, 2, 0, 1, 3, 6, 12, 0.5, 1, 4, 2, 2),
            box_row(3, D2, "0000000002", "AAA", 1, "Ann", "One", "36:00", 10, 3, 6, 1, 2, 4, 4, 4, 1.0, 0, 0, 2, 2),
            box_row(4, D2, "0000000002", "BBB", 2, "Bo", "Two", "12:15", 10, 1, 0, 2, 1, 1, 5, 10, 0.5, 0, 2, 0, 0),
            # a re-sent line (larger seq) and a line of a game that never went final
            box_row(5, D1, "0000000001", "AAA", 1, "Ann", "One", "31:00", 99, 5, 4, 1, 0, 2, 8, 16, 0.5, 2, 5, 2, 4),
            box_row(6, D2, "0000000003", "AAA", 1, "Ann", "One", "10:00", 5, 0, 0, 0, 0, 0, 2, 2, 1.0, 0, 0, 1, 1),
        ],
        schemas.BOX_SCORE,
    )
    scoreboard = spark.createDataFrame(
        [(1, D1, "0000000001", None, 3, "Final", None, "AAA", "BBB", TS),
         (2, D2, "0000000002", None, 3, "Final", None, "AAA", "BBB", TS),
         (3, D2, "0000000003", None, 2, "Q2", None, "AAA", "BBB", TS)],
        schemas.SCOREBOARD,
    )
    directory = spark.createDataFrame(
        [(10, "AAA", "Alpha", "East", "North"), (20, "BBB", "Beta", "West", "South")],
        schemas.TEAM_DIRECTORY,
    )
    season = spark.createDataFrame(
        [(10, "Alpha", 2, 1, 1, 0.5, 110.0, 104.7, 5.3, 0.5, 1.5, 17.0, 0.2, 0.8, 0.5, 12.0,
          0.55, 0.58, 99.0, 82.5, 200, 0.5)],
        schemas.TEAM_SEASON,
    )
    bio = spark.createDataFrame([], schemas.PLAYER_BIO)
    b = loading.load_box_scores(box, scoreboard)
    return {
        "box": b,
        "team_info": loading.build_team_info(directory),
        "team_season": loading.build_team_season(season),
        "player_info": loading.build_player_info(b, bio),
    }


def test_minutes_and_dedupe(tables):
    got = {(r.game_id, r.player_id): (r.min, r.pts) for r in tables["box"].collect()}
    assert got == {
        ("0000000001", 1): (30.0, 20), ("0000000001", 2): (24.5, 15),
        ("0000000002", 1): (36.0, 10), ("0000000002", 2): (12.2, 10),
    }


def test_results_and_records(tables):
    results = teams.team_game_results(tables["box"])
    got = {(r.game_id, r.team): r.result for r in results.collect()}
    assert got == {("0000000001", "AAA"): "W", ("0000000001", "BBB"): "L",
                   ("0000000002", "AAA"): "L", ("0000000002", "BBB"): "L"}
    rec = {r.team: r for r in teams.team_records(results, tables["team_info"]).collect()}
    a = rec["AAA"]
    assert (a.wins, a.losses, a.win_pct, a.avg_pts, a.avg_pts_allowed, a.avg_point_diff, a.fg_pct) == (
        1, 1, 0.5, 15.0, 12.5, 2.5, 0.6)
    assert (rec["BBB"].wins, rec["BBB"].losses) == (0, 2)


def test_averages_and_advanced(tables):
    avg = players.player_averages(tables["box"], tables["player_info"], tables["team_info"])
    p1 = avg.filter("player_id = 1").first()
    assert (p1.games_played, p1.min, p1.pts, p1.fg_pct) == (2, 33.0, 15.0, 0.75)
    adv = players.player_advanced_stats(
        tables["box"], tables["player_info"], tables["team_info"], tables["team_season"]
    ).filter("player_id = 1").first()
    assert (adv.ts_pct, adv.efg_pct, adv.ast_ratio, adv.tov_ratio, adv.three_pt_rate, adv.ft_rate,
            adv.pts_per_shot) == (0.663, 0.65, 0.259, 0.155, 0.25, 0.3, 1.325)
    assert (adv.usg_pct, adv.ortg, adv.drtg, adv.bpm_approx, adv.vorp_approx, adv.ws_approx) == (
        1.041, 104.7, 104.7, 18.65, 0.69, 0.6)


def test_consistency_needs_ten_games(tables):
    assert players.player_consistency(tables["box"]).count() == 0


def test_rolling(tables):
    rows = players.player_rolling_averages(tables["box"]).filter("player_id = 1").orderBy("game_date")
    assert [r.rolling_5_pts for r in rows.collect()] == [20.0, 15.0]


def test_compare_gap(spark, tables):
    results = teams.team_game_results(tables["box"])
    records = teams.team_records(results, tables["team_info"])
    pairs = reports.pairs_frame(spark, [("AAA", "BBB")])
    got = {r.stat: r for r in reports.compare_teams(records, tables["team_info"], pairs).collect()}
    assert len(got) == 14
    assert (got["avg_pts"].better, got["avg_pts"].gap_a, got["avg_pts"].gap_b) == ("A", "+20.0%", "-20.0%")
    assert (got["wins"].gap_a, got["wins"].gap_b) == ("+0.0%", "-0.0%")
    assert got["avg_blk"].better is None or got["avg_blk"].value_a != got["avg_blk"].value_b


def test_consistency_by_hand(spark):
    """Ten games of 10 and 20 points in turn, 2 rebounds each, and no assists but one."""
    lines = [(1, "Ann One", "AAA", 10 + 10 * (i % 2), 2, 10 if i == 0 else 0) for i in range(10)]
    lines += [(2, "Bo Two", "BBB", 5, 5, 5)] * 9  # one game short
    box = spark.createDataFrame(lines, "player_id long, player_name string, team string, pts long, reb long, ast long")
    (row,) = players.player_consistency(box).collect()
    assert (row.player_id, row.games_played, row.avg_pts, row.avg_reb, row.avg_ast) == (1, 10, 15.0, 2.0, 1.0)
    assert (row.var_pts, row.std_pts, row.cv_pts) == (27.78, 5.27, 0.351)  # 250 / 9
    assert (row.var_reb, row.std_reb, row.cv_reb) == (0.0, 0.0, 0.0)
    assert (row.var_ast, row.std_ast, row.cv_ast) == (10.0, 3.16, 3.162)  # 90 / 9


def test_shot_views_by_hand(spark):
    """Eight shots of one team: four at the rim (three made), three from the left corner (one made), one heave."""
    rim, corner, heave = ("Restricted Area", "2PT"), ("Left Corner 3", "3PT"), ("Backcourt", "3PT")
    shots = [(*rim, 1, 1), (*rim, 2, 1), (*rim, 2, 1), (*rim, None, 0), (*corner, 22, 1), (*corner, 23, 0), (*corner, 23, 0), (*heave, 60, 0)]
    rows = [("0000000001", D1, "AAA", zone, "Center", "any", kind, distance, made) for zone, kind, distance, made in shots]
    table = spark.createDataFrame(
        rows,
        "game_id string, game_date date, team string, shot_zone_basic string, shot_zone_area string, "
        "shot_zone_range string, shot_type string, shot_distance int, shot_made int",
    )
    zones = {r.shot_zone_basic: (r.attempts, r.makes, r.fg_pct, r.avg_distance) for r in shot_views.team_shot_zones(table).collect()}
    assert zones == {"Restricted Area": (4, 3, 0.75, 1.7), "Left Corner 3": (3, 1, 0.333, 22.7), "Backcourt": (1, 0, 0.0, 60.0)}
    (row,) = shot_views.team_shot_distribution(table).collect()
    assert (row.pct_restricted_area, row.pct_corner_3_left, row.pct_midrange) == (50.0, 37.5, 0.0)
    assert (row.total_attempts, row.total_makes, row.overall_fg_pct) == (8, 4, 0.5)
    games = {r.shot_zone_basic: (r.game_id, r.attempts, r.makes, r.fg_pct) for r in shot_views.game_shot_zones(table).collect()}
    assert games["Left Corner 3"] == ("0000000001", 3, 1, 0.333)


def test_records_need_two_readable_sides(spark):
    texts = ["41-12", " 7 - 3 ", "41-x", "x-12", "41", "--", None]
    rows = spark.createDataFrame([(text,) for text in texts], "record string")
    found = [tuple(r) for r in rows.select(record_part("record", 1), record_part("record", 2)).collect()]
    assert found == [(41, 12), (7, 3)] + [(None, None)] * 5
