"""Several seasons together: labelled player lines, careers and standings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.functions import mean_rounded, ratio_rounded
from courtlake.functions.numeric import tenths, thousandths
from courtlake.operators.dedupe import keep_first, keep_last
from courtlake.operators.loading import BOX_COLUMNS, conform_box_lines, played

LABELS = ["season", "competition", "stage"]
REGULAR = "Regular Season"
CAREER = "Career"


def game_labels(schedule: DataFrame) -> DataFrame:
    """Season, competition and stage of each game, from its last published schedule entry."""
    return keep_last(schedule.select("game_id", "seq", *LABELS), ["game_id"], ["seq"]).drop("seq")


def past_lines(current: DataFrame, past_feed: DataFrame) -> DataFrame:
    """Player lines of earlier seasons, cleaned like current ones; every past game counts as final.
    A game that has current lines drops its past ones."""
    past = keep_first(played(conform_box_lines(past_feed)), ["game_id", "player_id"]).select(*BOX_COLUMNS)
    return past.join(current.select("game_id").distinct(), "game_id", "left_anti")


def all_season_lines(current: DataFrame, past_feed: DataFrame, schedule: DataFrame) -> DataFrame:
    """Player lines of every season, labelled with season, competition and stage.

    ``current`` holds the loaded lines of this season. Games that were never scheduled keep their lines, with null labels.
    """
    lines = current.select(*BOX_COLUMNS).unionByName(past_lines(current, past_feed))
    return lines.join(game_labels(schedule), "game_id", "left").select(*LABELS, *BOX_COLUMNS)


def player_careers(lines: DataFrame) -> DataFrame:
    """Each player's regular seasons, and all of them together as season ``Career``.

    Players are told apart by id alone and carry the name of their latest game. Lines are first
    combined per player, season and team, so careers are added up from few rows.
    """
    totals = {"pts": F.col("pts"), "reb": F.col("reb"), "ast": F.col("ast"), "min": tenths("min")}
    totals |= {name: thousandths(name) for name in ("fg_pct", "fg3_pct", "ft_pct")}
    stints = (
        lines.filter((F.col("stage") == REGULAR) & F.col("season").isNotNull())
        .groupBy("player_id", "season", "team")
        .agg(
            F.count("*").alias("games"),
            F.max("pts").alias("high"),
            F.max(F.struct("game_date", "game_id", "player_name")).alias("latest"),
            *[F.sum(value).alias(f"s_{name}") for name, value in totals.items()],
            *[F.count(name).alias(f"n_{name}") for name in totals],
        )
    )
    seasons = (
        stints.withColumn("season", F.explode(F.array("season", F.lit(CAREER))))
        .groupBy("player_id", "season")
        .agg(
            F.count_distinct("team").alias("teams"),
            F.sum("games").alias("games_played"),
            F.max("high").alias("high_pts"),
            F.max("latest").alias("latest"),
            *[F.sum(f"{part}_{name}").alias(f"{part}_{name}") for name in totals for part in "sn"],
        )
    )
    latest = F.max("latest").over(Window.partitionBy("player_id"))
    return seasons.withColumn("latest", latest).select(
        "player_id", "season", F.col("latest.player_name").alias("player_name"), "teams", "games_played",
        *[F.col(f"s_{name}").alias(f"total_{name}") for name in ("pts", "reb", "ast")],
        "high_pts",
        mean_rounded("s_min", "n_min", 1, unit=10).alias("avg_min"),
        *[mean_rounded(f"s_{name}", f"n_{name}", 1).alias(f"avg_{name}") for name in ("pts", "reb", "ast")],
        *[mean_rounded(f"s_{name}", f"n_{name}", 3, unit=1000).alias(name) for name in ("fg_pct", "fg3_pct", "ft_pct")],
    )


def standings_history(results: DataFrame, schedule: DataFrame, team_info: DataFrame) -> DataFrame:
    """Conference standings after every date on which the conference played.

    ``results`` has a row for each league team and game; regular-season games count. Every team
    of the conference is listed on each date, with its state after its latest game so far.
    Equal win shares share a seed, and teams that have not played come last.
    """
    regular = game_labels(schedule).filter(F.col("stage") == REGULAR).select("game_id")
    games = results.join(regular, "game_id", "left_semi").select("team", "game_date", "game_id", "opponent", "result")
    sofar = Window.partitionBy("team").orderBy("game_date", "game_id", "opponent").rowsBetween(Window.unboundedPreceding, 0)
    ten = sofar.rowsBetween(-9, 0)
    won, lost = F.col("result") == "W", F.col("result") == "L"
    states = (
        games.withColumn("number", F.count("*").over(sofar))
        .withColumn("wins", F.count_if(won).over(sofar))
        .withColumn("l10", F.concat_ws("-", F.count_if(won).over(ten).cast("string"), F.count_if(lost).over(ten).cast("string")))
        .withColumn("last_won", F.coalesce(F.max(F.when(won, F.col("number"))).over(sofar), F.lit(0)))
        .withColumn("last_lost", F.coalesce(F.max(F.when(lost, F.col("number"))).over(sofar), F.lit(0)))
        .groupBy("team", "game_date")
        .agg(F.max(F.struct("number", "wins", "l10", (F.col("last_won") - F.col("last_lost")).alias("streak"))).alias("state"))
    )
    teams = team_info.select("team", "conference")
    dates = states.join(teams, "team").select("conference", "game_date").distinct()
    day = Window.partitionBy("team").orderBy("game_date").rowsBetween(Window.unboundedPreceding, 0)
    table = (
        dates.join(teams, "conference")
        .join(states, ["team", "game_date"], "left")
        .withColumn("state", F.last("state", ignorenulls=True).over(day))
        .select(
            "conference", "game_date", "team",
            F.coalesce("state.wins", F.lit(0)).alias("wins"),
            F.coalesce(F.col("state.number") - F.col("state.wins"), F.lit(0)).alias("losses"),
            F.coalesce("state.l10", F.lit("0-0")).alias("l10"),
            # Games since the last one that ended the other way, below 0 after a loss.
            F.coalesce("state.streak", F.lit(0)).alias("streak"),
        )
    )
    conference = Window.partitionBy("conference", "game_date")
    ahead = F.col("wins") - F.col("losses")
    share = F.try_divide("wins", F.col("wins") + F.col("losses"))
    return table.select(
        "conference", "game_date", "team",
        F.rank().over(conference.orderBy(share.desc_nulls_last())).cast("bigint").alias("seed"),
        "wins", "losses",
        ratio_rounded("wins", F.col("wins") + F.col("losses"), 3).alias("win_pct"),
        ((F.max(ahead).over(conference) - ahead) / 2).alias("games_back"),
        "l10", "streak",
    )
