"""Column expressions: parsing, exact rounding and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtlake.functions import (
    minutes_played,
    ratio_rounded,
    record_part,
    round_half_away,
    round_half_even_text,
    zone_short_label,
)


def one_column(spark, values, kind):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_minutes_parse_and_round_on_binary_value(spark):
    cases = {
        "0:03": 0.1, "12:03": 12.1, "12:15": 12.2, "12:21": 12.3, "12:45": 12.8,
        "30:00": 30.0, "24:30": 24.5, "0:00": 0.0, "0:02": 0.0, "1:59": 2.0,
        "12": None, "--:--": None, "": None, "ab:cd": None, None: None, " 1:00": None,
    }
    df = one_column(spark, list(cases), "string").select("v", minutes_played("v").alias("m"))
    got = {r["v"]: r["m"] for r in df.collect()}
    assert got == cases


def test_ratio_rounding_is_exact_half_away_from_zero(spark):
    rows = [(2035, 100, 1, 20.4), (2034, 100, 1, 20.3), (-2035, 100, 1, -20.4), (1, 8, 2, 0.13),
            (5, 0, 1, None), (0, 7, 3, 0.0), (2675, 1000, 2, 2.68), (None, 3, 1, None)]
    df = spark.createDataFrame(rows, "n long, d long, k int, want double")
    for n, d, k, want in rows:
        got = df.filter((F.col("n").eqNullSafe(F.lit(n))) & (F.col("d") == d)).select(
            ratio_rounded("n", "d", k).alias("r")
        ).first()["r"]
        assert got == want, (n, d, k)


@pytest.mark.parametrize(
    "x,d,want",
    [(2.5, 0, 3.0), (-2.5, 0, -3.0), (0.125, 2, 0.13), (1.005, 2, 1.0), (-0.04, 1, 0.0), (None, 1, None)],
)
def test_round_half_away_on_double(spark, x, d, want):
    df = spark.createDataFrame([(x,)], "v double")
    got = df.select(round_half_away("v", d).alias("r")).first()["r"]
    assert got == want
    if want == 0.0:
        assert str(got) == "0.0"  # no negative zero


def test_half_even_text(spark):
    df = one_column(spark, [0.25, 0.35, 20.0, 12.05, 1234.56], "double")
    got = [r[0] for r in df.select(round_half_even_text("v")).collect()]
    assert got == ["0.2", "0.3", "20.0", "12.1", "1234.6"]


def test_record_parts(spark):
    df = one_column(spark, ["41-12", "3-0", "--", None, "41", "a-b", "10-5-3"], "string")
    got = [(r[0], r[1]) for r in df.select(record_part("v", 1), record_part("v", 2)).collect()]
    assert got == [(41, 12), (3, 0), (None, None), (None, None), (None, None), (None, None), (10, 5)]


def test_zone_labels(spark):
    df = one_column(spark, ["Restricted Area", "Backcourt", "Somewhere Else", None], "string")
    got = [r[0] for r in df.select(zone_short_label("v")).collect()]
    assert got == ["RA", "Back", "Somewhere Else", None]


def _half_away(fr, d):
    from fractions import Fraction
    import math

    scaled = abs(fr) * 10**d
    q = math.floor(scaled + Fraction(1, 2))
    return math.copysign(q / 10**d, 1 if fr >= 0 else -1) + 0.0


def test_ratio_rounding_matches_exact_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(7)
    rows = [(rng.randint(-10**6, 10**6), rng.randint(1, 5000), rng.randint(0, 3)) for _ in range(3000)]
    rows += [(2 * k + 1, 2 * 10, 1) for k in range(50)]  # exact ties at one decimal
    df = spark.createDataFrame(rows, "n long, d long, k int")
    outs = {}
    for k in range(4):
        part = df.filter(F.col("k") == k).select("n", "d", ratio_rounded("n", "d", k).alias("r"))
        outs.update({(r.n, r.d, k): r.r for r in part.collect()})
    for n, d, k in rows:
        assert outs[(n, d, k)] == _half_away(Fraction(n, d), k), (n, d, k)


def test_minutes_match_python_rounding_for_every_clock_value(spark):
    values = [f"{m}:{s:02d}" for m in range(60) for s in range(60)]
    df = one_column(spark, values, "string").select("v", minutes_played("v").alias("m"))
    got = {r.v: r.m for r in df.collect()}
    for text in values:
        m, s = text.split(":")
        assert got[text] == round(int(m) + int(s) / 60, 1), text
