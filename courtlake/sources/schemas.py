"""Declared schemas of the landed feeds and of the stored tables.

Feeds are read with these schemas instead of inferring them, so a renamed or
retyped upstream column fails loudly at read time rather than deep in a view.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "long": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "date": DateType(),
        "timestamp": TimestampType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SCOREBOARD = _schema(
    "seq long, game_date date, gameId string, gameCode string, gameStatus int, "
    "gameStatusText string, gameEt string, homeTeamTricode string, awayTeamTricode string, "
    "landed_at timestamp"
)

BOX_SCORE = _schema(
    "seq long, game_date date, gameId string, teamTricode string, personId long, "
    "firstName string, familyName string, position string, minutes string, points long, "
    "reboundsTotal long, assists long, steals long, blocks long, turnovers long, "
    "fieldGoalsMade long, fieldGoalsAttempted long, fieldGoalsPercentage double, "
    "threePointersMade long, threePointersAttempted long, threePointersPercentage double, "
    "freeThrowsMade long, freeThrowsAttempted long, freeThrowsPercentage double, "
    "landed_at timestamp"
)

GAME_SUMMARY = _schema(
    "seq long, gameId string, game_date date, teamTricode string, pointsInThePaint long, "
    "pointsSecondChance long, pointsFromTurnovers long, pointsFastBreak long, biggestLead long, "
    "biggestScoringRun long, leadChanges long, timesTied long, benchPoints long, "
    "turnoversTeam long, turnoversTotal long, reboundsTeam long, landed_at timestamp"
)

GAME_INFO = _schema(
    "seq long, game_id string, game_date date, lead_changes long, times_tied long, "
    "attendance long, game_time string, landed_at timestamp"
)

LINE_SCORE = _schema(
    "seq long, game_id string, game_date date, team_id long, team_abbreviation string, "
    "team_city_name string, team_nickname string, team_wins_losses string, "
    "team_timeouts_remaining long, landed_at timestamp"
)

SHOT = _schema(
    "seq long, grid_type string, game_id string, game_event_id long, player_id long, "
    "player_name string, team_id long, team_name string, period int, minutes_remaining int, "
    "seconds_remaining int, event_type string, action_type string, shot_type string, "
    "shot_zone_basic string, shot_zone_area string, shot_zone_range string, shot_distance int, "
    "loc_x int, loc_y int, shot_attempted_flag int, shot_made_flag int, game_date date, "
    "landed_at timestamp"
)

PLAYER_BIO = _schema(
    "seq long, person_id long, display_first_last string, jersey string, position string, "
    "height string, weight string, country string, team_abbreviation string, team_name string, "
    "fetched_at timestamp"
)

TEAM_DIRECTORY = _schema(
    "team_id long, team string, team_name string, conference string, division string"
)

TEAM_SEASON = _schema(
    "team_id long, team_name string, gp long, w long, l long, w_pct double, off_rating double, "
    "def_rating double, net_rating double, ast_pct double, ast_to double, ast_ratio double, "
    "oreb_pct double, dreb_pct double, reb_pct double, tm_tov_pct double, efg_pct double, "
    "ts_pct double, pace double, pace_per40 double, poss long, pie double"
)

SCHEDULE = _schema(
    "seq long, game_id string, season string, competition string, stage string, game_date date, "
    "home_team_id long, away_team_id long, landed_at timestamp"
)

# The standings feed is wide and its column set varies between snapshots, so
# it is read with the file's own schema and projected tolerantly afterwards.
STANDINGS = None

# Stored fact tables, in column order.
BOX_SCORES_TABLE = _schema(
    "game_date date, game_id string, team string, player_id long, player_name string, "
    "min double, pts long, reb long, ast long, stl long, blk long, tov long, fgm long, "
    "fga long, fg_pct double, fg3m long, fg3a long, fg3_pct double, ftm long, fta long, "
    "ft_pct double"
)
