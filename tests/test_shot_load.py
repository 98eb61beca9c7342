"""Shots are shuffled once, by date where every game has one date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtlake.operators import loading
from tests.helpers import normalize

DAY = dt.date(2025, 12, 25)
FEED = (
    "seq long, game_id string, game_date date, player_id long, player_name string, team_id long, team_name string, period int, "
    "minutes_remaining int, seconds_remaining int, event_type string, action_type string, shot_type string, shot_zone_basic string, "
    "shot_zone_area string, shot_zone_range string, shot_distance int, loc_x int, loc_y int, shot_made_flag int"
)


def shot(seq, game, day=DAY, team=1, x=0):
    return (seq, game, day, 7, "Ana", team, "Owls", 1, 11, 30, "Made Shot", "Dunk", "2PT Field Goal", "Restricted Area", "Center(C)", "Less Than 8 ft.", 1, x, 2, 1)


def test_shots_dealt_by_date_are_the_same_and_stay_together(spark):
    games = [f"00200000{n:02}" for n in range(40)]
    rows = [shot(10 * n + k, game, x=k // 2) for n, game in enumerate(games) for k in range(4)]  # each spot twice
    rows += [shot(1000, games[0], team=2), shot(1001, "0020000099")]  # another club's, and a game without box lines
    feed = spark.createDataFrame(rows, FEED)
    teams = spark.createDataFrame([(game, "OWL", 1, DAY) for game in games], "game_id string, team string, team_id long, game_date date")
    by_date = loading.load_shot_charts(feed, teams)
    assert by_date.count() == 80
    assert normalize(by_date.collect()) == normalize(loading.load_shot_charts(feed, teams.drop("game_date")).collect())
    assert by_date.select(F.spark_partition_id()).distinct().count() <= loading.DATE_PARTS
    assert "rangepartitioning" not in by_date._jdf.queryExecution().executedPlan().toString()


def test_one_date_a_game_sees_other_and_missing_dates(spark):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "game_id string, game_date date")

    later = DAY + dt.timedelta(days=1)
    assert loading.one_date_a_game(rows(("1", DAY), ("1", DAY)), rows(("2", later)))
    assert not loading.one_date_a_game(rows(("1", DAY)), rows(("1", later)))
    assert not loading.one_date_a_game(rows(("1", DAY), ("1", None)))
