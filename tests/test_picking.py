"""Keep-first dedupe and one-row picks against a brute-force Python version.

The rows are made up for the test: random keys with repeats, exact copies
and NULLs in the value columns.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtlake.operators.dedupe import keep_first, keep_last
from courtlake.operators.picking import descending, pick_first


def made_up_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = (rng.choice(["a", "b", "c", None]), rng.randint(1, 6))
        seq = rng.randint(1, 40)
        value = rng.choice([None, rng.randint(-5, 5)])
        label = rng.choice(["x", "y", None])
        rows.append((*key, seq, value, label))
    rows += rows[:50]  # exact copies, as a retried file would land
    return rows


SCHEMA = "k1 string, k2 int, seq int, value int, label string"


def test_keep_first_matches_brute_force(spark):
    # What has the same key and seq is a copy.
    rows = [(k1, k2, seq, seq % 7 or None, f"label {seq % 5}") for k1, k2, seq, _, _ in made_up_rows(1)]
    got = [tuple(r) for r in keep_first(spark.createDataFrame(rows, SCHEMA), ["k1", "k2"]).collect()]

    def order(r):
        # seq first, then the other columns with NULLs first, like Spark's struct order
        return (r[2], r[3] is not None, r[3] or 0, r[4] is not None, r[4] or "")

    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or order(r) < order(best[k]):
            best[k] = r
    want = sorted(best.values(), key=lambda r: tuple(str(x) for x in r))
    got = sorted(got, key=lambda r: tuple(str(x) for x in r))
    assert got == want


def test_keep_last_takes_largest(spark):
    rows = made_up_rows(2)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.k1, r.k2): r.seq for r in keep_last(df, ["k1", "k2"], ["seq"]).collect()}
    want = {}
    for r in rows:
        want[(r[0], r[1])] = max(want.get((r[0], r[1]), -1), r[2])
    assert got == want


def test_pick_first_descending_nulls_last(spark):
    rows = made_up_rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    picked = pick_first(df, ["k1"], [descending("value"), F.col("k2"), F.col("seq")])
    got = {r.k1: (r.value, r.k2, r.seq) for r in picked.collect()}
    want = {}
    for r in rows:
        cand = (r[3] is None, -(r[3] or 0), r[1], r[2])
        if r[0] not in want or cand < want[r[0]][0]:
            want[r[0]] = (cand, (r[3], r[1], r[2]))
    assert got == {k: v[1] for k, v in want.items()}
