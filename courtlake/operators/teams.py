"""Team views: game results, records, monthly splits, head-to-head and game
summary averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions import mean_rounded, month_key, ratio_rounded
from courtlake.operators.dims import attach_team, only_league

TEAM_STATS = ["pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]

SUMMARY_MEASURES = [
    "pts_paint", "pts_second_chance", "pts_off_turnovers", "pts_fast_break", "largest_lead",
    "biggest_scoring_run", "lead_changes", "times_tied", "bench_points", "turnovers_team",
    "turnovers_total", "rebounds_team",
]


def team_game_results(box: DataFrame) -> DataFrame:
    """Team box totals per game paired with every other team of the game.

    Lines are aggregated to one row per team and game before the self-join, so
    the join sees two rows per game.  ``result`` is W only when strictly ahead;
    a tie or a missing score is L for both sides.  A game with one team yields
    no rows.
    """
    scores = box.groupBy("game_id", "game_date", "team").agg(
        *[F.sum(x).alias(f"team_{x}") for x in TEAM_STATS]
    )
    other = scores.select(
        F.col("game_id").alias("o_game_id"),
        F.col("team").alias("opponent"),
        F.col("team_pts").alias("opponent_pts"),
    )
    paired = scores.join(
        other, (F.col("game_id") == F.col("o_game_id")) & (F.col("team") != F.col("opponent"))
    )
    return paired.select(
        "game_id", "game_date", "team", *[f"team_{x}" for x in TEAM_STATS], "opponent",
        "opponent_pts",
        F.when(F.col("team_pts") > F.col("opponent_pts"), F.lit("W")).otherwise(F.lit("L")).alias(
            "result"
        ),
    )


def league_team_game_results(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Results of games between two league teams (filtered after pairing)."""
    return only_league(results, team_info, "team", "opponent")


def _record_aggs(extra: list[str]) -> list:
    aggs = [
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("result") == "W").alias("wins"),
        F.count_if(F.col("result") == "L").alias("losses"),
    ]
    for x in ["pts", *extra]:
        aggs += [F.sum(f"team_{x}").alias(f"s_{x}"), F.count(f"team_{x}").alias(f"n_{x}")]
    aggs += [F.sum("opponent_pts").alias("s_opp"), F.count("opponent_pts").alias("n_opp")]
    return aggs


def _record_cols(extra: list[str], pooled: list[str]) -> dict[str, object]:
    c = F.col
    cols = {
        "avg_pts": mean_rounded("s_pts", "n_pts", 1),
        "avg_pts_allowed": mean_rounded("s_opp", "n_opp", 1),
        # mean points minus mean points allowed, exactly, then rounded
        "avg_point_diff": ratio_rounded(
            c("s_pts") * c("n_opp") - c("s_opp") * c("n_pts"), c("n_pts") * c("n_opp"), 1
        ),
    }
    for x in extra:
        cols[f"avg_{x}"] = mean_rounded(f"s_{x}", f"n_{x}", 1)
    for made, att, name in pooled:
        # mean makes over mean attempts: (Σm/n_m) / (Σa/n_a)
        cols[name] = ratio_rounded(
            c(f"s_{made}") * c(f"n_{att}"), c(f"n_{made}") * c(f"s_{att}"), 3
        )
    return cols


POOLED = [("fgm", "fga", "fg_pct"), ("fg3m", "fg3a", "fg3_pct"), ("ftm", "fta", "ft_pct")]


def team_records(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Season record and per-game averages of every team, guests included,
    with pooled shooting percentages."""
    return records_of(record_totals(results), team_info)


def record_totals(results: DataFrame, *also: str) -> DataFrame:
    """Wins, losses, sums and non-null counts of every team, or of every team and ``also``."""
    return results.groupBy("team", *also).agg(*_record_aggs(["reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]))


def records_of(totals: DataFrame, team_info: DataFrame) -> DataFrame:
    """``team_records`` from record totals."""
    cols = _record_cols(["reb", "ast", "stl", "blk", "tov"], POOLED)
    out = totals.select(
        "team", "games_played", "wins", "losses",
        ratio_rounded("wins", "games_played", 3).alias("win_pct"),
        *[v.alias(k) for k, v in cols.items()],
    )
    out = attach_team(
        out, team_info, "team",
        {"team_name": "team_name", "conference": "conference", "division": "division",
         "logo_url": "logo_url"},
    )
    return out.select(
        "team", "team_name", "conference", "division", "logo_url", "games_played", "wins",
        "losses", "win_pct", "avg_pts", "avg_pts_allowed", "avg_point_diff", "avg_reb",
        "avg_ast", "avg_stl", "avg_blk", "avg_tov", "fg_pct", "fg3_pct", "ft_pct",
    )


def team_monthly_stats(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Each team's record and averages per calendar month (``yyyy-MM``)."""
    return monthly_of(monthly_totals(results), team_info)


def monthly_totals(results: DataFrame) -> DataFrame:
    """Wins, losses, sums and non-null counts of every team and month."""
    return results.withColumn("month", month_key("game_date")).groupBy("team", "month").agg(
        *_record_aggs(["reb", "ast", "tov", "fgm", "fga", "fg3m", "fg3a"])
    )


def monthly_of(totals: DataFrame, team_info: DataFrame) -> DataFrame:
    """``team_monthly_stats`` from monthly totals."""
    cols = _record_cols(["reb", "ast", "tov"], POOLED[:2])
    out = totals.select("team", "month", "games_played", "wins", "losses",
                        *[v.alias(k) for k, v in cols.items()])
    out = attach_team(
        out, team_info, "team",
        {"team_name": "team_name", "conference": "conference", "logo_url": "logo_url"},
    )
    return out.select(
        "team", "team_name", "conference", "logo_url", "month", "games_played", "wins",
        "losses", "avg_pts", "avg_pts_allowed", "avg_point_diff", "avg_reb", "avg_ast",
        "avg_tov", "fg_pct", "fg3_pct",
    )


def team_vs_team(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Record and scoring of every ordered pair of teams that met."""
    return meetings_of(meeting_totals(results), team_info)


def meeting_totals(results: DataFrame) -> DataFrame:
    """Wins, losses, sums and non-null counts of every ordered pair of teams."""
    return results.groupBy("team", "opponent").agg(*_record_aggs([]))


def meetings_of(totals: DataFrame, team_info: DataFrame) -> DataFrame:
    """``team_vs_team`` from totals per pair."""
    cols = _record_cols([], [])
    out = totals.select("team", "opponent", "games_played", "wins", "losses",
                        *[v.alias(k) for k, v in cols.items()])
    out = attach_team(out, team_info, "team", {"team_name": "team_name", "logo_url": "logo_url"})
    out = attach_team(
        out, team_info, "opponent",
        {"team_name": "opponent_name", "logo_url": "opponent_logo_url"},
    )
    return out.select(
        "team", "team_name", "logo_url", "opponent", "opponent_name", "opponent_logo_url",
        "games_played", "wins", "losses", "avg_pts", "avg_pts_allowed", "avg_point_diff",
    )


def _summary_means(summaries: DataFrame, measures: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("games_played")]
    for x in measures:
        aggs += [F.sum(x).alias(f"s_{x}"), F.count(x).alias(f"n_{x}")]
    return summaries.groupBy("team").agg(*aggs)


def team_advanced_stats(summaries: DataFrame, team_info: DataFrame) -> DataFrame:
    """Per-team means of the game summary measures.

    ``games_played`` counts rows, which equals distinct games because the
    summary table holds one row per game and team.
    """
    return summary_averages_of(summary_totals(summaries), team_info)


def summary_totals(summaries: DataFrame) -> DataFrame:
    """Rows, sums and non-null counts of every summary measure per team."""
    return _summary_means(summaries, SUMMARY_MEASURES)


def summary_averages_of(totals: DataFrame, team_info: DataFrame) -> DataFrame:
    """``team_advanced_stats`` from summary totals."""
    out = totals.select(
        "team", "games_played",
        *[mean_rounded(f"s_{x}", f"n_{x}", 1).alias(f"avg_{x}") for x in SUMMARY_MEASURES],
    )
    out = attach_team(out, team_info, "team", {"team_name": "team_name", "logo_url": "logo_url"})
    return out.select(
        "team", "team_name", "logo_url", "games_played",
        *[f"avg_{x}" for x in SUMMARY_MEASURES],
    )


ATTENDANCE_MEASURES = [
    "pts_paint", "pts_second_chance", "pts_off_turnovers", "pts_fast_break", "largest_lead",
    "lead_changes", "times_tied",
]


def team_attendance_stats(extended: DataFrame, team_info: DataFrame) -> DataFrame:
    """Per-team means of the extended game summaries, including attendance
    (whole numbers)."""
    totals = _summary_means(extended, ATTENDANCE_MEASURES + ["attendance"])
    out = totals.select(
        "team", "games_played",
        *[mean_rounded(f"s_{x}", f"n_{x}", 1).alias(f"avg_{x}") for x in ATTENDANCE_MEASURES],
        mean_rounded("s_attendance", "n_attendance", 0).alias("avg_attendance"),
    )
    out = attach_team(out, team_info, "team", {"team_name": "team_name", "logo_url": "logo_url"})
    return out.select(
        "team", "team_name", "logo_url", "games_played",
        *[f"avg_{x}" for x in ATTENDANCE_MEASURES], "avg_attendance",
    )


def game_sides(scoreboard: DataFrame) -> DataFrame:
    """Home and away team codes of each final game, from its first final
    scoreboard poll (smallest ``seq``)."""
    finals = scoreboard.filter(F.col("gameStatus") == 3)
    first = finals.groupBy(F.col("gameId").alias("game_id")).agg(
        F.min(F.struct("seq", "homeTeamTricode", "awayTeamTricode")).alias("_first")
    )
    return first.select(
        "game_id",
        F.col("_first.homeTeamTricode").alias("home_team"),
        F.col("_first.awayTeamTricode").alias("away_team"),
    )


def home_road_records(results: DataFrame, sides: DataFrame, team_info: DataFrame) -> DataFrame:
    """Each team's wins and losses at home and on the road, with ``W-L``
    texts like the standings' home and road columns.  A result row counts as
    home when the team is the game's home code and as road when it is the
    away code; rows of games without a final poll count in neither."""
    placed = results.select("game_id", "team", "result").join(sides, "game_id", "left")
    at_home = F.col("team") == F.col("home_team")
    on_road = F.col("team") == F.col("away_team")
    won, lost = F.col("result") == "W", F.col("result") == "L"
    totals = placed.groupBy("team").agg(
        F.count_if(at_home & won).alias("home_wins"),
        F.count_if(at_home & lost).alias("home_losses"),
        F.count_if(on_road & won).alias("road_wins"),
        F.count_if(on_road & lost).alias("road_losses"),
    )
    out = totals.select(
        "team", "home_wins", "home_losses",
        F.concat_ws("-", F.col("home_wins").cast("string"), F.col("home_losses").cast("string")).alias("home_record"),
        "road_wins", "road_losses",
        F.concat_ws("-", F.col("road_wins").cast("string"), F.col("road_losses").cast("string")).alias("road_record"),
    )
    out = attach_team(out, team_info, "team", {"team_name": "team_name"})
    return out.select(
        "team", "team_name", "home_wins", "home_losses", "home_record", "road_wins",
        "road_losses", "road_record",
    )
