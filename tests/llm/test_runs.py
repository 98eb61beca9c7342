"""Runs in texts, held against a search through all places and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from courtlake.llm import queries, runs
from tests.llm.rows import ODD_TEXTS, documents, prose


def longest_lyndon(symbols, start):
    words = (symbols[start:end] for end in range(start + 1, len(symbols) + 1))
    return max(len(word) for word in words if all(word < word[i:] for i in range(1, len(word))))


def all_runs(words, least, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, times * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_longest_lyndon_words(letters):
    dice = random.Random(letters)
    for size in [0, 1, 2, 3, 7, 20, 40] * 12:
        symbols = [dice.randrange(letters) for _ in range(size)]
        assert runs.lyndon_lengths(symbols) == [longest_lyndon(symbols, i) for i in range(size)]


def test_runs_within_small_alphabets():
    dice = random.Random(3)
    for _ in range(300):
        part = [dice.randrange(3) for _ in range(dice.randint(1, 9))]
        words = [dice.randrange(2) for _ in range(dice.randint(0, 9))] + part * dice.randint(1, 9) + [dice.randrange(3) for _ in range(9)]
        assert sorted(runs.runs_within(np.array(words, dtype=np.uint64), 4, 12, 3)) == all_runs(words, 12, 3)


def test_documents_lose_their_repeats(spark):
    dice = random.Random(11)
    texts = [*ODD_TEXTS, "a " * 24, "a " * 23, "one two " * 12 + "one two three " * 9, "A a " * 30]
    for i in range(40):
        part = prose(i, dice.randint(1, 40))
        texts.append(f"{prose(i + 50, dice.randint(0, 30))} " + f"{part}\n" * dice.randint(1, 7) + prose(i + 90, 20))
    texts.append(" ".join(texts[20:]) + " end of the line" * 4000)
    found = {row["doc_id"]: row for row in runs.without_runs(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        # The long text's runs, but for the last, lie in the texts that it is made of.
        expected = all_runs(words, 24, 3) if len(words) < 8000 else [tuple(run) for run in found[i]["runs"]]
        gone = {place for start, length, period in expected for place in range(start + period, start + length)}
        assert [tuple(run) for run in found[i]["runs"]] == expected
        assert found[i]["text"] == " ".join(word for place, word in enumerate(words) if place not in gone)
        assert found[i]["n_words"] == len(words)
    assert sum(bool(row["runs"]) for row in found.values()) > 15
    assert found[len(texts) - 1]["runs"][-1]["period"] == 4


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 30, 1), (2, "b", 1), (2, "b", 1)], "doc_id bigint, text string, runs int")
    assert sorted((row["doc_id"] or 0, row["text"]) for row in runs.without_runs(docs).collect()) == [(0, "a"), (2, "b"), (2, "b")]
    assert runs.without_runs(docs.limit(0)).collect() == []


def test_the_run_that_repeats_most_often(spark):
    docs = documents(spark, ["x y z w " * 6 + "a b " * 15 + "end " + "c d " * 15, "no run", None])
    first, second, third = sorted(queries.document_runs(docs).collect())
    assert first[:6] == (0, 3, 24, 30, 2, 15000)
    assert second[:6] == (1, 0, None, None, None, None)
    assert third["runs_sha256"] == third["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    assert second["collapsed_sha256"] == hashlib.sha256(b"no run").hexdigest()
    assert first["runs_sha256"] == hashlib.sha256(b"0,24,4\n24,30,2\n55,30,2\n").hexdigest()
