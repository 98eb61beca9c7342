"""Ratings of league teams that take the strength of their opponents into account."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START_RATING = 1500.0
STEP = 20.0


def linked_teams(pairs: DataFrame) -> DataFrame:
    """``team`` and ``league``, the smallest code among all teams it is linked to by games.

    ``pairs`` has a row for each team and opponent. Every pass takes the smallest code one game further and
    then to the teams of the team so named, so even long chains take few passes.
    """
    links = pairs.select("team", "opponent").distinct().checkpoint(eager=True)
    named = links.groupBy("team").agg(F.least("team", F.min("opponent")).alias("league")).checkpoint(eager=True)
    while True:
        near = links.join(named.select(F.col("team").alias("opponent"), F.col("league").alias("near")), "opponent")
        near = near.groupBy("team").agg(F.min("near").alias("near"))
        far = named.select(F.col("team").alias("league"), F.col("league").alias("far"))
        found = named.join(near, "team").join(far, "league")
        found = found.select("team", "league", F.least("league", "near", "far").alias("next")).checkpoint(eager=True)
        if found.filter(F.col("next") < F.col("league")).isEmpty():
            return named
        named = found.select("team", F.col("next").alias("league"))


def solved(team: np.ndarray, opponent: np.ndarray, games: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """Ratings with mean 0 such that each team's total margin equals the sum of its games' rating differences.

    Conjugate gradients, which need as many steps as there are teams at most, and far fewer in a
    usual schedule. Only pairs that met take memory.
    """
    size = team.max() + 1
    played = np.bincount(team, games, size)
    rating, rest = np.zeros(size), np.bincount(team, margin, size)
    rest -= rest.mean()
    least = 1e-11 * max(np.abs(rest).max(), 1)
    step, scaled, before = np.zeros(size), rest / played, 1.0
    for _ in range(20 * size):
        if np.abs(rest).max() <= least:
            break
        now = rest @ scaled
        step = scaled + now / before * step
        moved = played * step - np.bincount(team, games * step[opponent], size)
        pace = now / (step @ moved)
        rating, rest, before = rating + pace * step, rest - pace * moved, now
        scaled = rest / played
    return rating - rating.mean()


def opponent_adjusted_ratings(league_results: DataFrame) -> DataFrame:
    """Each team's mean scoring margin, corrected for the strength of its opponents.

    ``rating`` is the mean margin plus the mean rating of the opponents, one for each game. Ratings
    average 0 among teams that are linked by games. Games are first added up per pair of teams,
    so what a task solves grows with the pairs that met and not with the games.
    """
    scored = league_results.filter(F.col("team_pts").isNotNull() & F.col("opponent_pts").isNotNull())
    pairs = scored.groupBy("team", "opponent").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("team_pts") - F.col("opponent_pts")).alias("margin")
    )
    schema = "team string, games_played bigint, avg_margin double, schedule_strength double, rating double"

    def rate(rows: pd.DataFrame) -> pd.DataFrame:
        names, team = np.unique(rows["team"], return_inverse=True)
        opponent = np.searchsorted(names, rows["opponent"])
        games, margin = rows["games"].to_numpy(), rows["margin"].to_numpy(dtype=float)
        rating = solved(team, opponent, games, margin)
        played = np.bincount(team, games)
        mean, strength = np.bincount(team, margin) / played, np.bincount(team, games * rating[opponent]) / played
        return pd.DataFrame(
            {"team": names, "games_played": played.astype("int64"), "avg_margin": mean, "schedule_strength": strength, "rating": mean + strength}
        )

    return pairs.join(linked_teams(pairs), "team").groupBy("league").applyInPandas(rate, schema)


def strength_ratings(league_results: DataFrame) -> DataFrame:
    """Every team's rating before and after each of its games, carried from game to game in playing order.

    All teams start at ``START_RATING``. The winner of a game takes ``STEP`` points from the loser, less what it was
    expected to win. A later game never changes an earlier rating. Games without exactly two scored sides are left out.

    Only teams linked by games influence each other, so each such league is rated for itself. Its games
    pass through a task in order, one batch at a time, and only the ratings are kept.
    """
    side = F.struct("team", "team_pts", "game_date")
    games = league_results.groupBy("game_id").agg(F.array_sort(F.collect_list(side)).alias("sides"))  # two, in a sound game
    games = games.filter((F.size("sides") == 2) & F.forall("sides", lambda side: side.team_pts.isNotNull()))
    a, b = F.col("sides")[0], F.col("sides")[1]
    games = games.select(
        "game_id", F.least(a.game_date, b.game_date).alias("day"), a.game_date.alias("a_date"), b.game_date.alias("b_date"),
        a.team.alias("a"), b.team.alias("b"), (F.signum((a.team_pts - b.team_pts).cast("double")) / 2 + 0.5).alias("won"),
    )
    both = games.select(F.col("a").alias("team"), F.col("b").alias("opponent"))
    leagues = linked_teams(both.unionByName(both.select(F.col("opponent").alias("team"), F.col("team").alias("opponent"))))
    schema = "game_date date, game_id string, team string, opponent string, rating_before double, win_expectancy double, rating_after double"

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratings: dict[str, float] = {}
        for batch in batches:
            rows = []
            for game in batch.itertuples(index=False):
                one, other = ratings.get(game.a, START_RATING), ratings.get(game.b, START_RATING)
                for date, team, opponent, own, against, won in (
                    (game.a_date, game.a, game.b, one, other, game.won),
                    (game.b_date, game.b, game.a, other, one, 1 - game.won),
                ):
                    expected = 1 / (1 + 10 ** ((against - own) / 400))
                    ratings[team] = own + STEP * (won - expected)
                    rows.append((date, game.game_id, team, opponent, own, expected, ratings[team]))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])

    ordered = games.join(leagues.withColumnRenamed("team", "a"), "a").repartition("league").sortWithinPartitions("day", "game_id")
    return ordered.mapInPandas(rate, schema)
