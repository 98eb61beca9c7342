"""League, team, player and shot reports built on the views.

Where a dashboard page takes one selected team or player, these take an
optional list and otherwise compute for every team or player, so one job
serves every selection.  Parameter lists are small user input; everything else
is derived from the tables with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.functions import (
    month_label,
    record_part,
    round_half_even_text,
    zone_short_label,
)
from courtlake.operators.dims import only_league
from courtlake.operators.picking import descending, pick_first

# -- primary stint ---------------------------------------------------------


def primary_by_games(df: DataFrame, team_info: DataFrame) -> DataFrame:
    """League stints only, then one row per player name: the stint with the
    most games, ties by smaller player id, then team code."""
    league = only_league(df, team_info, "team")
    return pick_first(
        league, ["player_name"], [-F.col("games_played"), F.col("player_id"), F.col("team")]
    )


def primary_by_high_points(highs: DataFrame, team_info: DataFrame) -> DataFrame:
    """League stints only, then one row per player name: the stint with the
    highest single-game points (NULLs last), ties by player id, then team."""
    league = only_league(highs, team_info, "team")
    return pick_first(
        league, ["player_name"], [descending("season_high_pts"), F.col("player_id"), F.col("team")]
    )


ADVANCED_METRICS = [
    "ts_pct", "efg_pct", "ast_ratio", "tov_ratio", "three_pt_rate", "ft_rate", "pts_per_shot",
    "usg_pct", "ortg", "drtg", "bpm_approx", "vorp_approx", "ws_approx",
]


def primary_player_advanced(advanced: DataFrame, team_info: DataFrame) -> DataFrame:
    picked = primary_by_games(advanced, team_info)
    return picked.select("player_name", "player_id", "team", "games_played", *ADVANCED_METRICS)


# -- leaders ---------------------------------------------------------------

LEADER_STATS = ["pts", "reb", "ast", "stl", "blk"]
BOARD_STATS = ["pts", "reb", "ast", "fg3m", "stl", "blk"]


def _stat_pool(primary_averages: DataFrame, stats: Sequence[str], min_games: int) -> DataFrame:
    pool = primary_averages.filter(
        F.col("player_name").isNotNull() & (F.col("games_played") >= min_games)
    ).select("player_name", "player_id", "team", "games_played", *stats)
    long = pool.unpivot(
        ["player_name", "player_id", "team", "games_played"], list(stats), "stat", "value"
    )
    return long.filter(F.col("value").isNotNull())


def stat_leaders(primary_averages: DataFrame, min_games: int = 58) -> DataFrame:
    """Leader per stat among players with at least ``min_games`` games: the
    highest rounded mean, ties by more games, then name (code point order)."""
    long = _stat_pool(primary_averages, LEADER_STATS, min_games)
    best = pick_first(
        long, ["stat"],
        [-F.col("value"), -F.col("games_played"), F.col("player_name"), F.col("player_id"),
         F.col("team")],
    )
    return best.select("stat", "player_name", "player_id", "team", "value", "games_played")


def leaderboards(primary_averages: DataFrame, k: int = 5, min_games: int = 58) -> DataFrame:
    """Top ``k`` per stat, ranked from 1.  The ``row_number() <= k`` filter is
    planned as a window group limit, so each task keeps only its local top
    ``k`` rows before the shuffle."""
    long = _stat_pool(primary_averages, BOARD_STATS, min_games)
    w = Window.partitionBy("stat").orderBy(
        F.col("value").desc(), F.col("games_played").desc(), F.col("player_name").asc(),
        F.col("player_id").asc(), F.col("team").asc(),
    )
    ranked = long.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "stat", F.col("rank").cast("int").alias("rank"), "player_name", "player_id", "team",
        "value", "games_played",
    )


# -- pick lists ------------------------------------------------------------


def player_options(primary_averages: DataFrame) -> DataFrame:
    """Sorted distinct player names (code point order)."""
    return (
        primary_averages.select("player_name")
        .filter(F.col("player_name").isNotNull())
        .distinct()
        .orderBy("player_name")
    )


def team_options(records: DataFrame, team_info: DataFrame) -> DataFrame:
    """Sorted distinct names of league teams with a record."""
    league = only_league(records, team_info, "team")
    return (
        league.select("team_name")
        .filter(F.col("team_name").isNotNull())
        .distinct()
        .orderBy("team_name")
    )


# -- player pages ----------------------------------------------------------


def _named(df: DataFrame, players: Iterable[str] | None) -> DataFrame:
    df = df.filter(F.col("player_name").isNotNull())
    if players is not None:
        df = df.filter(F.col("player_name").isin(list(players)))
    return df


def player_profile(
    primary_averages: DataFrame,
    primary_advanced: DataFrame,
    primary_highs: DataFrame,
    primary_consistency: DataFrame,
    players: Iterable[str] | None = None,
) -> DataFrame:
    """One row per league player: bio, averages, shooting, advanced metrics,
    season highs and spread, matched by player name (missing parts NULL)."""
    base = _named(primary_averages, players).select(
        "player_name", "player_id", "team", "team_name", "position", "jersey", "headshot_url",
        "pts", "reb", "ast", "stl", "blk", "tov", "min", "fg_pct", "fg3_pct", "ft_pct",
    )
    adv = primary_advanced.select(
        "player_name", "ts_pct", "efg_pct", "usg_pct", "bpm_approx", "vorp_approx",
        "ws_approx", "ortg",
    )
    highs = primary_highs.select(
        "player_name", "season_high_pts", "season_high_reb", "season_high_ast",
        "season_high_stl", "season_high_blk",
    )
    spread = primary_consistency.select(
        "player_name", "std_pts", "var_pts", "cv_pts", "std_reb", "var_reb", "cv_reb",
        "std_ast", "var_ast", "cv_ast",
    )
    return (
        base.join(adv, "player_name", "left")
        .join(highs, "player_name", "left")
        .join(spread, "player_name", "left")
    )


def compare_players(
    primary_averages: DataFrame,
    primary_advanced: DataFrame,
    primary_consistency: DataFrame,
    players: Sequence[str],
) -> DataFrame:
    """Side-by-side basic line, advanced metrics and spread of the listed
    players; fewer than two names give no rows."""
    names = list(dict.fromkeys(players))
    base = primary_averages.filter(F.col("player_name").isin(names))
    if len(names) < 2:
        base = base.limit(0)
    base = base.select(
        "player_name", "team", "games_played", "min", "pts", "reb", "ast", "stl", "blk", "tov",
        "fg_pct", "fg3_pct", "ft_pct",
    )
    adv = primary_advanced.select(
        "player_name", "ts_pct", "efg_pct", "usg_pct", "bpm_approx", "vorp_approx", "ws_approx",
        "ortg", "drtg",
    )
    spread = primary_consistency.select(
        "player_name", "avg_pts", "std_pts", "cv_pts", "avg_reb", "std_reb", "cv_reb",
        "avg_ast", "std_ast", "cv_ast",
    )
    return base.join(adv, "player_name", "left").join(spread, "player_name", "left")


def player_stat_vectors(primary_averages: DataFrame, players: Iterable[str] | None = None) -> DataFrame:
    """Long ``(player_name, stat, value)`` form of five averages; NULL values
    stay as rows."""
    base = _named(primary_averages, players).select("player_name", *LEADER_STATS)
    return base.unpivot(["player_name"], LEADER_STATS, "stat", "value")


GAME_LOG_COLUMNS = [
    "player_id", "game_date", "game_id", "team", "opponent", "min", "fgm", "fga", "fg_pct",
    "fg3m", "fg3a", "fg3_pct", "ftm", "fta", "ft_pct", "pts", "reb", "ast", "stl", "blk", "tov",
]


def player_game_log(
    box: DataFrame,
    results: DataFrame,
    player_ids: Iterable[int] | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Each player's box lines with the opponent, newest first, numbered from
    0 and split into pages of ``page_size``.  A player has one line per game, so
    a window holds a career at most."""
    if player_ids is not None:
        box = box.filter(F.col("player_id").isin(list(player_ids)))
    opponents = results.select("game_id", "team", "opponent")
    lines = box.join(opponents, ["game_id", "team"], "left").select(*GAME_LOG_COLUMNS)
    order = [F.col("game_date").desc(), F.col("game_id").asc(), F.col("opponent").asc_nulls_first()]
    player = Window.partitionBy("player_id")
    numbered = lines.withColumn("row_number", F.row_number().over(player.orderBy(*order)).cast("long") - 1)
    return numbered.withColumn("_rows", F.count(F.lit(1)).over(player)).select(
        *GAME_LOG_COLUMNS,
        "row_number",
        F.floor(F.col("row_number") / page_size).cast("long").alias("page"),
        (F.floor((F.col("_rows") - 1) / page_size) + 1).cast("long").alias("total_pages"),
    )


def scoring_trend(
    rolling: DataFrame, team_info: DataFrame, players: Iterable[str] | None = None
) -> DataFrame:
    """Points and trailing point means of league stints, oldest first.  The
    league filter runs after the rolling means, so they still span guest or
    traded stints."""
    league = _named(only_league(rolling, team_info, "team"), players)
    return league.select(
        "player_name", "player_id", "team", "game_date", "game_id", "pts", "rolling_5_pts",
        "rolling_10_pts", "rolling_15_pts",
    ).orderBy("player_name", "game_date", "game_id", "player_id")


def opponent_splits(
    vs_opponent: DataFrame, team_info: DataFrame, player_ids: Iterable[int] | None = None
) -> DataFrame:
    """Games and averages against each league opponent, best scoring first."""
    df = only_league(vs_opponent, team_info, "opponent")
    if player_ids is not None:
        df = df.filter(F.col("player_id").isin(list(player_ids)))
    return df.select(
        "player_id", "player_name", "team", "opponent", "games_played", "avg_pts", "avg_reb",
        "avg_ast", "avg_fg_pct",
    ).orderBy(F.col("player_id"), F.col("avg_pts").desc(), F.col("opponent"), F.col("team"))


# -- shot chart --------------------------------------------------------------


def filter_shots(
    shots: DataFrame,
    player_ids: Iterable[int] | None = None,
    months: Sequence[str] = (),
    zones: Sequence[str] = (),
) -> DataFrame:
    """Shots of the listed players (all when None) in the listed ``Mon yyyy``
    months and basic zones; an empty list means no filter."""
    if player_ids is not None:
        shots = shots.filter(F.col("player_id").isin(list(player_ids)))
    if months:
        shots = shots.filter(month_label("game_date").isin(list(months)))
    if zones:
        shots = shots.filter(F.col("shot_zone_basic").isin(list(zones)))
    return shots


def player_shots(
    shots: DataFrame,
    player_ids: Iterable[int] | None = None,
    months: Sequence[str] = (),
    zones: Sequence[str] = (),
    view: str = "All",
) -> DataFrame:
    """Shot positions and outcomes for a shot chart, by date; ``view`` is
    All, Made or Missed.  Repeated identical rows are kept."""
    df = filter_shots(shots, player_ids, months, zones)
    if view == "Made":
        df = df.filter(F.col("shot_made") == 1)
    elif view == "Missed":
        df = df.filter(F.col("shot_made") == 0)
    elif view != "All":
        raise ValueError(f"view must be All, Made or Missed, not {view!r}")
    # The keys after the date spread a busy day over many tasks.
    clock = ["period", F.desc("minutes_remaining"), F.desc("seconds_remaining")]
    return df.orderBy("game_date", "game_id", "player_id", *clock, "loc_x", "loc_y").select(
        "player_id", "loc_x", "loc_y", "shot_made", "shot_zone_basic", "shot_type", "game_date"
    )


def _listed_players(spark: SparkSession, shots: DataFrame, player_ids: Iterable[int] | None) -> DataFrame:
    if player_ids is None:
        return shots.select("player_id").distinct()
    ids = sorted(set(int(p) for p in player_ids))
    return spark.createDataFrame([(p,) for p in ids], "player_id long")


def shot_summary(
    shots: DataFrame,
    player_ids: Iterable[int] | None = None,
    months: Sequence[str] = (),
    zones: Sequence[str] = (),
) -> DataFrame:
    """Attempts, makes, misses and percentage (0-100, unrounded; 0 without
    shots) of each listed player's filtered shots, before the made/missed
    view filter.  Every listed player gets a row."""
    filtered = filter_shots(shots, player_ids, months, zones)
    totals = filtered.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("shot_made").cast("long").alias("makes")
    )
    listed = _listed_players(shots.sparkSession, shots, player_ids)
    out = listed.join(totals, "player_id", "left").select(
        "player_id",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("makes", F.lit(0)).cast("long").alias("makes"),
    )
    return out.select(
        "player_id", "attempts", "makes", (F.col("attempts") - F.col("makes")).alias("misses"),
        F.coalesce(
            F.try_divide(F.col("makes").cast("double"), F.col("attempts").cast("double"))
            * F.lit(100.0),
            F.lit(0.0),
        ).alias("fg_pct"),
    )


def zone_breakdown(
    shots: DataFrame,
    player_ids: Iterable[int] | None = None,
    months: Sequence[str] = (),
    zones: Sequence[str] = (),
) -> DataFrame:
    """Per player and basic zone: attempts, makes, accuracy (0-100, one
    decimal, ties to even), short label, and bar width relative to the
    player's busiest zone."""
    filtered = filter_shots(shots, player_ids, months, zones).filter(
        F.col("shot_zone_basic").isNotNull()
    )
    per_zone = filtered.groupBy("player_id", "shot_zone_basic").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("shot_made").cast("long").alias("makes")
    )
    busiest = Window.partitionBy("player_id")
    pct = F.col("makes").cast("double") / F.col("attempts").cast("double") * F.lit(100.0)
    out = per_zone.select(
        "player_id",
        "shot_zone_basic",
        zone_short_label("shot_zone_basic").alias("short_label"),
        "attempts",
        "makes",
        round_half_even_text(pct).cast("double").alias("fg_pct"),
        (
            (F.col("attempts") * 100 - (F.col("attempts") * 100) % F.max("attempts").over(busiest))
            / F.max("attempts").over(busiest)
        ).cast("int").alias("bar_pct"),
    )
    return out.orderBy(F.col("player_id"), F.col("attempts").desc(), F.col("shot_zone_basic"))


def shot_facets(shots: DataFrame, player_ids: Iterable[int] | None = None) -> DataFrame:
    """The month and zone values each player's shot chart can filter on."""
    df = filter_shots(shots, player_ids)
    months = df.select("player_id", F.lit("month").alias("facet"), month_label("game_date").alias("value"))
    zones = df.filter(F.col("shot_zone_basic").isNotNull()).select(
        "player_id", F.lit("zone").alias("facet"), F.col("shot_zone_basic").alias("value")
    )
    return months.union(zones).distinct()


# -- league and team pages ----------------------------------------------------


def conference_standings(standings: DataFrame, conference: str | None = None) -> DataFrame:
    """Standings by conference and seed, with wins and losses parsed from the
    record text."""
    types = {
        "teamid": "bigint", "conference": "string", "playoffrank": "bigint", "teamname": "string",
        "record": "string", "winpct": "double", "conferencegamesback": "double", "l10": "string",
        "currentstreak": "bigint",
    }
    present = set(standings.columns)
    # the snapshot keeps only the columns the feed had; absent ones read as NULL
    df = standings.select(
        *[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    )
    if conference is not None:
        df = df.filter(F.col("conference") == conference)
    return df.select(
        "teamid", "conference", "playoffrank", "teamname", "record",
        record_part("record", 1).alias("wins"),
        record_part("record", 2).alias("losses"),
        "winpct", "conferencegamesback", "l10", "currentstreak",
    ).orderBy("conference", "playoffrank")


def _ratings_by_name(team_season: DataFrame) -> DataFrame:
    """One rating row per team display name (the smallest team id when a
    name repeats)."""
    return pick_first(team_season, ["team_name"], [F.col("team_id")])


def team_profile(
    records: DataFrame,
    team_advanced: DataFrame,
    team_season: DataFrame,
    team_info: DataFrame,
    teams: Iterable[str] | None = None,
) -> DataFrame:
    """One profile row per league team: record, scoring and shooting, game
    summary averages, and season ratings matched by display name."""
    base = only_league(records, team_info, "team")
    if teams is not None:
        base = base.filter(F.col("team").isin(list(teams)))
    base = base.select(
        "team", "team_name", "conference", "division", "logo_url",
        F.concat(F.col("wins").cast("string"), F.lit("-"), F.col("losses").cast("string")).alias(
            "record"
        ),
        "win_pct", "avg_pts", "avg_pts_allowed", "avg_point_diff", "fg_pct", "fg3_pct", "ft_pct",
    )
    adv = team_advanced.select(
        "team", "avg_pts_paint", "avg_pts_fast_break", "avg_bench_points",
        "avg_pts_second_chance", "avg_pts_off_turnovers", "avg_lead_changes",
    )
    ratings = _ratings_by_name(team_season).select(
        "team_name", "off_rating", "def_rating", "net_rating", "pace", "pie", "efg_pct"
    )
    return base.join(adv, "team", "left").join(ratings, "team_name", "left").select(
        "team", "team_name", "conference", "division", "logo_url", "record", "win_pct",
        "avg_pts", "avg_pts_allowed", "avg_point_diff", "fg_pct", "fg3_pct", "ft_pct",
        "avg_pts_paint", "avg_pts_fast_break", "avg_bench_points", "avg_pts_second_chance",
        "avg_pts_off_turnovers", "avg_lead_changes", "off_rating", "def_rating", "net_rating",
        "pace", "pie", "efg_pct",
    )


def team_monthly_report(
    monthly: DataFrame, team_info: DataFrame, teams: Iterable[str] | None = None
) -> DataFrame:
    """A league team's month-by-month record and scoring, in month order."""
    df = only_league(monthly, team_info, "team")
    if teams is not None:
        df = df.filter(F.col("team").isin(list(teams)))
    return df.select(
        "team", "month", "games_played", "wins", "losses", "avg_pts", "avg_pts_allowed",
        "avg_point_diff", "fg_pct", "fg3_pct",
    ).orderBy("team", "month")


def pairs_frame(spark: SparkSession, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """A ``(team_a, team_b)`` frame from a list of requested pairs."""
    rows = sorted({(a, b) for a, b in pairs if a != b})
    return spark.createDataFrame(rows, "team_a string, team_b string")


def head_to_head(
    team_vs_team: DataFrame, team_info: DataFrame, pairs: DataFrame | None = None
) -> DataFrame:
    """A's record against B for the requested pairs (default: every pair of
    league teams that met).  Ties count for B."""
    met = only_league(team_vs_team, team_info, "team", "opponent").select(
        F.col("team").alias("team_a"),
        F.col("opponent").alias("team_b"),
        "games_played",
        F.col("wins").alias("a_wins"),
        F.col("losses").alias("b_wins"),
        "avg_point_diff",
    )
    if pairs is not None:
        met = met.join(pairs, ["team_a", "team_b"], "left_semi")
    return met


def league_matchups(results: DataFrame, team_info: DataFrame) -> DataFrame:
    """Ordered pairs of league teams that met at least once."""
    games = only_league(results, team_info, "team", "opponent")
    return games.select(F.col("team").alias("team_a"), F.col("opponent").alias("team_b")).distinct()


RECORD_COMPARISON = [
    ("wins", True), ("losses", False), ("win_pct", True), ("avg_pts", True),
    ("avg_pts_allowed", False), ("avg_point_diff", True), ("avg_reb", True), ("avg_ast", True),
    ("avg_stl", True), ("avg_blk", True), ("avg_tov", False), ("fg_pct", True),
    ("fg3_pct", True), ("ft_pct", True),
]

RATING_COMPARISON = [
    ("off_rating", True), ("def_rating", False), ("net_rating", True), ("pace", True),
    ("efg_pct", True), ("ts_pct", True), ("tov_pct", False), ("pie", True),
]


def _compare(values: DataFrame, pairs: DataFrame, stats: list[tuple[str, bool]]) -> DataFrame:
    """Side-by-side values of each pair with the better side and the gap.

    ``values`` has one row per team (column ``team``) and a column per stat.
    The gap is ``|(a - b) / b| * 100`` (0 when ``b`` is 0), relative to B for
    both sides, shown with one decimal; equal or missing values give none.
    """
    names = [s for s, _ in stats]
    long = values.select(
        "team", *[F.col(s).cast("double").alias(s) for s in names]
    ).unpivot(["team"], names, "stat", "value")
    higher = F.create_map(*[x for s, h in stats for x in (F.lit(s), F.lit(h))])
    side_a = long.select(F.col("team").alias("team_a"), "stat", F.col("value").alias("value_a"))
    side_b = long.select(F.col("team").alias("team_b"), "stat", F.col("value").alias("value_b"))
    joined = pairs.join(side_a, "team_a").join(side_b, ["team_b", "stat"])
    a, b = F.col("value_a"), F.col("value_b")
    decided = a.isNotNull() & b.isNotNull() & (a != b)
    a_wins = (a > b) == F.try_element_at(higher, F.col("stat"))
    better = F.when(decided, F.when(a_wins, F.lit("A")).otherwise(F.lit("B")))
    size = F.when(b == 0, F.lit(0.0)).otherwise(F.abs((a - b) / b) * F.lit(100.0))
    text = F.concat(round_half_even_text(size), F.lit("%"))
    plus, minus = F.concat(F.lit("+"), text), F.concat(F.lit("-"), text)
    return joined.select(
        "team_a", "team_b", "stat", "value_a", "value_b",
        better.alias("better"),
        F.when(decided, F.when(a_wins, plus).otherwise(minus)).alias("gap_a"),
        F.when(decided, F.when(a_wins, minus).otherwise(plus)).alias("gap_b"),
    )


def compare_teams(records: DataFrame, team_info: DataFrame, pairs: DataFrame) -> DataFrame:
    """Fourteen season stats of A and B side by side for each pair in
    ``pairs`` (columns ``team_a``, ``team_b``; see ``pairs_frame`` and
    ``league_matchups``).  Both teams need a record."""
    league = only_league(records, team_info, "team")
    wanted = only_league(pairs, team_info, "team_a", "team_b").filter(
        F.col("team_a") != F.col("team_b")
    )
    return _compare(league, wanted, RECORD_COMPARISON)


def compare_team_ratings(
    team_season: DataFrame,
    records: DataFrame,
    team_info: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Eight season ratings of A and B side by side.  Each side's ratings are
    matched by the team's display name; a pair missing either side gives no
    rows."""
    named = only_league(records, team_info, "team").select("team", "team_name")
    ratings = _ratings_by_name(team_season).select(
        "team_name", *[s for s, _ in RATING_COMPARISON]
    )
    values = named.join(ratings, "team_name", "inner").drop("team_name")
    wanted = only_league(pairs, team_info, "team_a", "team_b").filter(
        F.col("team_a") != F.col("team_b")
    )
    return _compare(values, wanted, RATING_COMPARISON)


def matchup_games(results: DataFrame, team_info: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Games of A against B, newest first within each pair."""
    games = only_league(results, team_info, "team", "opponent").select(
        F.col("team").alias("team_a"),
        F.col("opponent").alias("team_b"),
        "game_id", "game_date", "team_pts", "opponent_pts", "result",
    )
    if pairs is not None:
        games = games.join(pairs, ["team_a", "team_b"], "left_semi")
    return games.orderBy("team_a", "team_b", F.col("game_date").desc(), "game_id")
