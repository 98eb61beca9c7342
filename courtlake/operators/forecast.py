"""How the regular season may end, from a given date on."""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.dedupe import keep_last
from courtlake.operators.ratings import START_RATING, strength_ratings
from courtlake.operators.seasons import REGULAR

# Seasons are played out BLOCKS times PER_BLOCK times, so a chance is off by 0.0025 or less most of the time.
BLOCKS = 20
PER_BLOCK = 2000


def season_forecast(
    league_results: DataFrame, schedule: DataFrame, team_info: DataFrame, season: str, day: dt.date, spots: int = 8
) -> DataFrame:
    """Each team's record up to ``day``, its expected wins, and its chances of place 1 and of a place up to ``spots``.

    Teams keep the strength rating that they have on ``day``, which sets their chance in every open game. Final places go by the
    share of games won within the conference, equal shares by lot. Open games are added up per pair of
    teams and played out in many tasks, so what a task holds grows with the pairs that meet.
    """
    results = league_results.filter(F.col("game_date") <= F.lit(day))
    entries = keep_last(schedule.select("game_id", "seq", "season", "stage", "home_team_id", "away_team_id"), ["game_id"], ["seq"])
    games = entries.filter((F.col("season") == season) & (F.col("stage") == REGULAR))
    records = results.join(games, "game_id", "left_semi").groupBy("team").agg(
        F.count_if(F.col("result") == "W").alias("wins"), F.count_if(F.col("result") == "L").alias("losses")
    )
    last = F.max_by("rating_after", F.struct("game_date", "game_id")).alias("rating")
    rated = strength_ratings(results).groupBy("team").agg(last)
    teams = team_info.select("team", "team_id", "conference").join(records, "team", "left").join(rated, "team", "left")
    teams = teams.fillna({"wins": 0, "losses": 0, "rating": START_RATING}).checkpoint(eager=True)

    def side(name: str) -> DataFrame:
        return teams.select(F.col("team_id").alias(f"{name}_team_id"), F.struct("team", "conference", "rating").alias(name))

    opened = games.join(results.select("game_id"), "game_id", "left_anti").join(side("home"), "home_team_id").join(side("away"), "away_team_id")
    pairs = opened.filter(F.col("home.team") != F.col("away.team")).groupBy("home", "away").agg(F.count("*").alias("games"))
    chance = 1 / (1 + F.pow(F.lit(10.0), (F.col("away.rating") - F.col("home.rating")) / 400))
    pairs = pairs.withColumn("chance", chance).checkpoint(eager=True)

    def share(name: str, expected) -> DataFrame:
        return pairs.select(F.col(f"{name}.team").alias("team"), "games", (F.col("games") * expected).alias("more"))

    ahead = share("home", F.col("chance")).unionByName(share("away", 1 - F.col("chance"))).groupBy("team").agg(
        F.sum("games").alias("games_left"), F.sum("more").alias("more")
    )
    teams = teams.join(ahead, "team", "left").fillna({"games_left": 0, "more": 0.0})
    return teams.join(_places(teams, pairs, spots), "team").select(
        "conference", "team", "wins", "losses", "games_left", "rating", (F.col("wins") + F.col("more")).alias("expected_wins"),
        *[(F.col(c) / (BLOCKS * PER_BLOCK)).alias(f"{c}_chance") for c in ("first", "playoff")],
    )


def _places(teams: DataFrame, pairs: DataFrame, spots: int) -> DataFrame:
    """How often each team ended first and within ``spots``."""
    block = F.explode(F.sequence(F.lit(1), F.lit(BLOCKS))).alias("block")
    table = teams.select(F.coalesce("conference", F.lit("")).alias("conference"), "team", "wins", (F.col("wins") + F.col("losses") + F.col("games_left")).alias("total"), block)
    either = F.array_distinct(F.transform(F.array("home.conference", "away.conference"), lambda c: F.coalesce(c, F.lit(""))))
    meetings = pairs.select(F.explode(either).alias("conference"), F.col("home.team").alias("home"), F.col("away.team").alias("away"), "games", "chance")
    meetings = meetings.select("*", block)

    def play(table: pd.DataFrame, meetings: pd.DataFrame) -> pd.DataFrame:
        table, meetings = table.sort_values("team"), meetings.sort_values(["home", "away"])
        if table.empty:
            return pd.DataFrame({"team": [], "first": [], "playoff": []})
        dice = np.random.default_rng([zlib.crc32(table["conference"].iloc[0].encode()), table["block"].iloc[0]])
        place = {team: i for i, team in enumerate(table["team"])}
        wins = np.repeat(table["wins"].to_numpy(dtype=float)[:, None], PER_BLOCK, axis=1)
        for pair in meetings.itertuples(index=False):
            won = dice.binomial(pair.games, pair.chance, PER_BLOCK)
            for team, more in ((pair.home, won), (pair.away, pair.games - won)):
                if team in place:
                    wins[place[team]] += more
        shares = wins / np.maximum(table["total"].to_numpy(), 1)[:, None]
        order = np.lexsort((dice.random(shares.shape), -shares), axis=0)
        count = [np.bincount(order[:n].ravel(), minlength=len(table)) for n in (1, spots)]
        return pd.DataFrame({"team": table["team"], "first": count[0], "playoff": count[1]})

    key = ["conference", "block"]
    ended = table.groupBy(*key).cogroup(meetings.groupBy(*key)).applyInPandas(play, "team string, first bigint, playoff bigint")
    return ended.groupBy("team").agg(F.sum("first").alias("first"), F.sum("playoff").alias("playoff"))
