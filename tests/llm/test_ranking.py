"""Ranked search, held against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from courtlake.llm import ranking
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({code: code + 32 for code in range(65, 91)})


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def expected(texts, items, k):
    counts = {i: Counter(terms(text)) for i, text in texts if terms(text)}
    total = sum(sum(count.values()) for count in counts.values())
    held = Counter(term for count in counts.values() for term in count)
    rows = []
    for item_id, item in items:
        scores = []
        for doc_id, count in counts.items():
            m = 75 + 25 * sum(count.values()) * len(counts) // total
            score = 0
            for term in terms(item):
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
                score += weight * (1000000000 * count[term] // (1000 * count[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_the_best_documents_are_those_of_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GROUP", 500)
    dice = random.Random(5)
    texts = [*ODD_TEXTS, *[prose(200, 40)] * 30]
    texts += [prose(300 + i, dice.choice([3, 20, 60, 300])) + " rare" * dice.randint(0, 12) for i in range(300)]
    items = [(i, prose(300 + i, 12) + " Rare the the") for i in range(15)]
    items += [(50, prose(200, 40)), (51, None), (52, " . "), (53, "unseenterm"), (54, "İI É 123"), (55, texts[11][:3000])]
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    rows = ranking.best_documents(documents(spark, texts), frame, 7).collect()
    assert sorted(map(tuple, rows)) == expected(list(enumerate(texts)), items, 7)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b", 1), (4, "a b c", 1), (4, "a b c", 1), (5, None, 1), (6, "c", 1)], "doc_id bigint, text string, score int")
    items = spark.createDataFrame([("x", "b", 1), (None, "c", 2)], "item_id string, text string, rank int")
    found = ranking.best_documents(docs, items).collect()
    assert sorted((row["item_id"] or "", row["rank"], row["doc_id"]) for row in found) == [("", 1, 6), ("", 2, 4), ("", 3, 4), ("x", 1, 4), ("x", 2, 4)]
    assert ranking.best_documents(docs.limit(0), items).collect() == []
    assert ranking.best_documents(docs, items.limit(0)).collect() == []
