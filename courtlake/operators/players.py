"""Player views: per-stint averages, advanced metrics, spread, highs,
opponent splits and rolling form.

A *stint* is ``(player_name, player_id, team)``: a traded player has one per
team.  All views aggregate the cleaned box lines first and attach dimension
attributes afterwards; the dimensions are unique per key, so this is equal to
joining first and cheaper (the join sees one row per stint, not per game).

Means are rounded half away from zero from exact integer sums (see
``courtlake.functions.numeric``), so they do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions import mean_rounded, ratio_rounded, round_half_away, safe_divide
from courtlake.functions.numeric import tenths, thousandths
from courtlake.operators.dims import attach_team
from courtlake.operators.sequence import CHUNK, trailing

STINT = ["player_name", "player_id", "team"]
COUNT_STATS = ["pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta"]
PCT_STATS = ["fg_pct", "fg3_pct", "ft_pct"]


def stint_totals(box: DataFrame, group: Sequence[str] = STINT) -> DataFrame:
    """Exact per-group sums and non-null counts of every box stat.

    ``s_<x>``/``n_<x>`` hold the sum and count of ``x``; minutes are summed in
    tenths and percentages in thousandths.  ``rows`` is the number of lines,
    which equals the distinct games of a stint because the box table holds one
    line per game and player.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in COUNT_STATS:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    aggs += [F.sum(tenths("min")).alias("s_min"), F.count("min").alias("n_min")]
    for c in PCT_STATS:
        aggs += [F.sum(thousandths(c)).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    return box.groupBy(*group).agg(*aggs)


def _means(prefix: str = "") -> dict[str, object]:
    out = {"min": mean_rounded("s_min", "n_min", 1, unit=10)}
    for c in COUNT_STATS:
        out[c] = mean_rounded(f"s_{c}", f"n_{c}", 1)
    for c in PCT_STATS:
        out[c] = mean_rounded(f"s_{c}", f"n_{c}", 3, unit=1000)
    return {f"{prefix}{k}": v for k, v in out.items()}


def player_averages(box: DataFrame, player_info: DataFrame, team_info: DataFrame) -> DataFrame:
    """Per-game averages of every stint, with the player's bio (current team
    name) and the stint team's logo, conference and division."""
    return averages_of(stint_totals(box), player_info, team_info)


def averages_of(totals: DataFrame, player_info: DataFrame, team_info: DataFrame) -> DataFrame:
    """``player_averages`` from stint totals."""
    means = _means()
    stints = totals.select(
        *STINT, F.col("rows").alias("games_played"), *[v.alias(k) for k, v in means.items()]
    )
    bio = player_info.select("player_id", "headshot_url", "position", "jersey", "team_name")
    out = stints.join(bio, "player_id", "left")
    out = attach_team(
        out, team_info, "team",
        {"logo_url": "team_logo_url", "conference": "conference", "division": "division"},
    )
    return out.select(
        *STINT, "headshot_url", "position", "jersey", "team_name", "team_logo_url",
        "conference", "division", "games_played", "min", "pts", "reb", "ast", "stl", "blk",
        "tov", "fgm", "fga", "fg_pct", "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct",
    )


def _efficiency(c) -> dict[str, object]:
    """Shooting-efficiency ratios from rounded per-game means (columns ``c(x)``)."""
    shots = c("fga") + F.lit(0.44) * c("fta")
    return {
        "ts_pct": round_half_away(safe_divide(c("pts"), F.lit(2.0) * shots), 3),
        "efg_pct": round_half_away(safe_divide(c("fgm") + F.lit(0.5) * c("fg3m"), c("fga")), 3),
        "ast_ratio": round_half_away(safe_divide(c("ast"), shots + c("ast") + c("tov")), 3),
        "tov_ratio": round_half_away(safe_divide(c("tov"), shots + c("ast") + c("tov")), 3),
        "three_pt_rate": round_half_away(safe_divide(c("fg3a"), c("fga")), 3),
        "ft_rate": round_half_away(safe_divide(c("fta"), c("fga")), 3),
        "pts_per_shot": round_half_away(safe_divide(c("pts"), shots), 3),
    }


def player_advanced_stats(
    box: DataFrame, player_info: DataFrame, team_info: DataFrame, team_season: DataFrame
) -> DataFrame:
    """Shooting, usage, rating and value estimates per stint.

    Ratios use the rounded per-game means, usage and rating use unrounded stint
    totals; possessions and defensive rating come from the stint team's season
    ratings (matched by team id).
    """
    return advanced_of(stint_totals(box), player_info, team_info, team_season)


def advanced_of(totals: DataFrame, player_info: DataFrame, team_info: DataFrame, team_season: DataFrame) -> DataFrame:
    """``player_advanced_stats`` from stint totals."""
    means = _means()
    base = totals.select(
        *STINT,
        F.col("rows").alias("games_played"),
        *[v.alias(k) for k, v in means.items()],
        (F.col("s_min") / F.lit(10.0)).alias("total_min"),
        F.col("s_fga").alias("total_fga"),
        F.col("s_fta").alias("total_fta"),
        F.col("s_tov").alias("total_tov"),
    )
    bio = player_info.select("player_id", "headshot_url", "position")
    base = base.join(bio, "player_id", "left")
    base = attach_team(
        base, team_info, "team",
        {"team_id": "team_id", "team_name": "team_name", "logo_url": "team_logo_url"},
    )
    ratings = team_season.select("team_id", "possessions", "def_rating")
    base = base.join(ratings, "team_id", "left")

    c = F.col
    gp = c("games_played").cast("double")
    plays = c("total_fga") + F.lit(0.44) * c("total_fta") + c("total_tov")
    value = (
        c("pts") + F.lit(0.7) * c("ast") + F.lit(0.7) * c("reb") + c("stl") + c("blk") - c("tov")
        - F.lit(0.7) * (c("fga") - c("fgm")) - F.lit(0.4) * (c("fta") - c("ftm"))
    )
    per36 = safe_divide(value, c("min")) * F.lit(36.0)
    wins = (
        c("pts") + c("reb") + c("ast") + c("stl") + c("blk") - c("tov")
        - (c("fga") - c("fgm")) - (c("fta") - c("ftm"))
    )
    metrics = _efficiency(c)
    metrics["usg_pct"] = round_half_away(
        safe_divide(plays, c("possessions") * (c("total_min") / (gp * F.lit(48.0) * F.lit(5.0)))),
        3,
    )
    metrics["ortg"] = round_half_away(safe_divide(c("pts"), safe_divide(plays, gp)) * F.lit(100.0), 1)
    metrics["drtg"] = round_half_away(c("def_rating"), 1)
    metrics["bpm_approx"] = round_half_away(per36, 2)
    metrics["vorp_approx"] = round_half_away(
        (per36 + F.lit(2.0)) * (c("total_min") / F.lit(48.0)) * (gp / F.lit(82.0)), 2
    )
    metrics["ws_approx"] = round_half_away(
        safe_divide(wins, gp) / F.lit(30.0) * gp, 2
    )
    return base.select(
        *STINT, "team_name", "headshot_url", "position", "team_logo_url", "games_played",
        "min", "pts", "reb", "ast", "stl", "blk", "tov", "fgm", "fga", "fg3m", "fg3a",
        "ftm", "fta", "fg_pct", "fg3_pct", "ft_pct",
        *[v.alias(k) for k, v in metrics.items()],
    )


def player_efficiency(averages: DataFrame) -> DataFrame:
    """Efficiency ratios computed straight from the rounded season averages,
    without team data."""
    metrics = _efficiency(F.col)
    return averages.select(
        *STINT, "games_played", "pts", "reb", "ast", "stl", "blk", "tov",
        *[v.alias(k) for k, v in metrics.items()],
    )


def player_consistency(box: DataFrame, min_games: int = 10) -> DataFrame:
    """Mean, sample deviation, sample variance and coefficient of variation of
    points, rebounds and assists per stint with at least ``min_games`` lines.

    Variance is the exact rational ``(nΣx² − (Σx)²) / (n(n−1))`` of integer
    sums, so it is the same however the rows were partitioned.
    """
    return consistency_of(spread_totals(box), min_games)


def spread_totals(box: DataFrame) -> DataFrame:
    """Lines, sums, sums of squares and non-null counts of points, rebounds and assists per stint."""
    aggs = [F.count(F.lit(1)).alias("games_played")]
    for x in ("pts", "reb", "ast"):
        aggs += [
            F.sum(x).alias(f"s_{x}"),
            F.sum(F.col(x) * F.col(x)).alias(f"q_{x}"),
            F.count(x).alias(f"n_{x}"),
        ]
    return box.groupBy(*STINT).agg(*aggs)


def consistency_of(totals: DataFrame, min_games: int = 10) -> DataFrame:
    """``player_consistency`` from spread totals."""
    totals = totals.filter(F.col("games_played") >= min_games)
    cols = {}
    for x in ("pts", "reb", "ast"):
        n, s, q = F.col(f"n_{x}"), F.col(f"s_{x}"), F.col(f"q_{x}")
        num = n * q - s * s
        den = F.when(n >= 2, n * (n - 1))
        variance = safe_divide(num, den)
        deviation = F.sqrt(variance)
        mean = safe_divide(s, n)
        cols[f"avg_{x}"] = mean_rounded(s, n, 1)
        cols[f"std_{x}"] = round_half_away(deviation, 2)
        cols[f"var_{x}"] = ratio_rounded(num, den, 2)
        cols[f"cv_{x}"] = round_half_away(
            F.when(mean != 0, deviation / mean), 3
        )
    order = ["avg_pts", "avg_reb", "avg_ast", "std_pts", "std_reb", "std_ast",
             "var_pts", "var_reb", "var_ast", "cv_pts", "cv_reb", "cv_ast"]
    return totals.select(*STINT, "games_played", *[cols[k].alias(k) for k in order])


HIGH_STATS = ["pts", "reb", "ast", "stl", "blk", "fgm", "fg3m", "ftm", "min"]


def player_season_highs(box: DataFrame) -> DataFrame:
    """Single-game highs of each stint."""
    return box.groupBy(*STINT).agg(*[F.max(x).alias(f"season_high_{x}") for x in HIGH_STATS])


def player_vs_opponent(box: DataFrame, results: DataFrame) -> DataFrame:
    """Games and average line of each stint against each opponent.

    Lines join the team game results on ``(game_id, team)``, so games with a
    single team drop out.
    """
    return opponent_averages_of(opponent_totals(box, results))


def opponent_totals(box: DataFrame, results: DataFrame) -> DataFrame:
    """Lines, sums and non-null counts per stint and opponent."""
    pairs = results.select("game_id", "team", "opponent")
    joined = box.join(pairs, ["game_id", "team"], "inner")
    aggs = [F.count(F.lit(1)).alias("games_played")]
    for x in ("pts", "reb", "ast", "stl", "blk"):
        aggs += [F.sum(x).alias(f"s_{x}"), F.count(x).alias(f"n_{x}")]
    aggs += [F.sum(tenths("min")).alias("s_min"), F.count("min").alias("n_min")]
    aggs += [F.sum(thousandths("fg_pct")).alias("s_fg_pct"), F.count("fg_pct").alias("n_fg_pct")]
    return joined.groupBy(*STINT, "opponent").agg(*aggs)


def opponent_averages_of(totals: DataFrame) -> DataFrame:
    """``player_vs_opponent`` from totals per stint and opponent."""
    return totals.select(
        *STINT, "opponent", "games_played",
        *[mean_rounded(f"s_{x}", f"n_{x}", 1).alias(f"avg_{x}") for x in ("pts", "reb", "ast", "stl", "blk")],
        mean_rounded("s_min", "n_min", 1, unit=10).alias("avg_min"),
        mean_rounded("s_fg_pct", "n_fg_pct", 3, unit=1000).alias("avg_fg_pct"),
    )


def player_rolling_averages(
    box: DataFrame,
    sizes: Sequence[int] = (5, 10, 15),
    series: str = "player_name",
    chunk: int = CHUNK,
) -> DataFrame:
    """Trailing means of points, rebounds and assists at every player game.

    A series is every line sharing ``series`` (by default the player name, so
    it spans trades; NULL names form one series), ordered by date, game id and
    player id; each mean covers the current line and up to ``n - 1`` lines
    before it.  Series are evaluated in chunks of ``chunk`` lines, so that no
    single task holds a whole series (see ``courtlake.operators.sequence``).
    """
    frames = {f"rolling_{n}_{x}": (x, n) for n in sizes for x in ("pts", "reb", "ast")}
    base = box.select(*STINT, "game_date", "game_id", "pts", "reb", "ast")
    return trailing(
        base, series, "game_date", ["game_id", "player_id"], frames,
        lambda c, w: mean_rounded(F.sum(c).over(w), F.count(c).over(w), 1),
        chunk,
    )
