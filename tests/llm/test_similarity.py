"""Near duplicates, repeated passages and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from courtlake.llm.components import connected_components
from courtlake.llm.jaccard import SKETCH, document_sets, shared_shingles, similar_documents, texts_of
from tests.llm.rows import ODD_TEXTS, documents, prose


def edited(text: str, seed: int, every: int) -> str:
    dice, words = random.Random(seed), text.split(" ")
    for i in range(dice.randrange(every), len(words), every):
        words[i] = f"w{dice.randrange(10**6)}"
    return " ".join(words)


def components(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in nodes}


@pytest.mark.parametrize("count", [1, 40])
def test_components(spark, count):
    dice = random.Random(count)
    links = [(i, i + 1) for i in range(count)] + [(dice.randrange(100, 300), dice.randrange(100, 300)) for _ in range(120)]
    nodes = sorted({node for link in links for node in link if link[0] != link[1]})
    found = connected_components(spark.createDataFrame([*links, (7, None)], "a bigint, b bigint")).collect()
    assert {row.node: row.component for row in found} == components([x for x in links if x[0] != x[1]], nodes)
    assert len(found) == len(nodes)


def test_similar_documents(spark):
    """Copies, near copies of all degrees, a passage in many documents, and odd texts."""
    shared = prose(99, 60)
    bases = [prose(i, 20 + 12 * i) for i in range(12)]
    near = [edited(base, i, every) for i, base in enumerate(bases) for every in (20, 35, 60, 100, 200)]
    hub = [edited(prose(50, 150), i, 60) for i in range(40)]
    passages = [f"{prose(1000 + i, 15 + i)} {shared}" for i in range(40)]
    reordered = [" ".join([prose(70, 100), prose(71, 5 + i)]) for i in range(8)]
    texts = [*ODD_TEXTS, *near, *bases, *hub, *passages, *reordered, bases[3].upper(), *bases[:4], "one two", "One  TWO", "two one"]

    def shingles(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(text) for text in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    expected = components(links, list(range(len(texts))))
    found = {row.doc_id: row for row in similar_documents(documents(spark, texts)).collect()}
    assert {i: row.n_shingles for i, row in found.items()} == {i: len(own) for i, own in enumerate(sets)}
    assert {i: row.component_id for i, row in found.items()} == expected


def test_similar_documents_without_rows_or_ids(spark):
    rows = documents(spark, ["a b c", "a b c"])
    assert similar_documents(rows.limit(0)).collect() == []
    nameless = rows.selectExpr("cast(null as bigint) as doc_id", "text")
    assert [row.component_id for row in similar_documents(nameless).collect()] == [None, None]


def test_a_common_phrase_is_no_reason_to_compare(spark):
    """Only documents that share enough shingles for a similarity of 0.75 are compared with others."""
    phrase = prose(5, 6)
    texts = [f"{prose(100 + i, 400)} {phrase}" for i in range(30)]
    texts.append(edited(texts[0], 1, 100))
    rows, levels = texts_of(documents(spark, texts)), np.zeros(SKETCH, dtype=np.uint8)
    sets = document_sets(rows, levels, shared_shingles(rows, levels, 75), 75)
    assert {row.doc_id for row in sets.collect() if row.tokens} == {0, 30}
