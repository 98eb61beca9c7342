"""Test items found in documents, held against a search through every window."""

from __future__ import annotations

import random
import re

from courtlake.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({code: code + 32 for code in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items, width=10):
    own = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        wanted = words(item)
        size = min(len(wanted), width)
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), len(found), sorted(found), bool(hit)


def test_every_window_is_found(spark):
    items = [(i, prose(i, 30)) for i in range(12)]
    items += [(20, prose(3, 30)), (21, "the of"), (22, prose(1, 9000)[-300:]), (23, None), (24, " .,; "), (5, items[5][1]), (100, "İI É")]
    dice = random.Random(7)
    texts = [*ODD_TEXTS, *ODD_TEXTS[:3]]
    for i in range(60):
        lines = prose(100 + i, dice.randint(0, 80)).split()
        for _ in range(dice.randint(0, 3)):
            item = words(items[dice.randrange(12)][1])
            begin = dice.randrange(20)
            part = item[begin : begin + dice.randint(5, 30)]
            lines[len(lines) // 2 : len(lines) // 2] = [word.upper() + dice.choice([" ", ". ", "-", "\n"]) for word in part]
        texts.append(" ".join(lines))
    frame = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.contamination(documents(spark, texts), frame).collect()
    found = {row["doc_id"]: (row["n_words"], row["n_hit"], row["n_items"], row["item_ids"], row["contaminated"]) for row in rows}
    assert len(rows) == len(texts)
    assert found == {i: expected(text, items) for i, text in enumerate(texts)}
    assert sum(row["contaminated"] for row in rows) > 20


def test_words_near_their_places_match_with_slack(spark):
    docs = documents(spark, ["one two three four five", "one two x three four five", "five four three two one", "one two three"])
    items = spark.createDataFrame([("a", "one two three four five")], "item_id string, text string")
    index = decontamination.build_index(docs)
    exact = decontamination.find_items(index, items, width=5).collect()
    near = decontamination.find_items(index, items, width=5, slack=1).collect()
    assert [(row["doc_id"], row["start"], row["n_words"]) for row in exact] == [(0, 0, 5)]
    assert sorted((row["doc_id"], row["exact"]) for row in near) == [(0, True), (1, False)]


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c", 1), (None, "a b", 1), (3, "c", 1), (3, "c", 1)], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame([(None, "a b c", 0), (8, "c", 0), (8, "c", 0)], "item_id bigint, text string, doc_id int")
    rows = decontamination.contamination(docs, items).collect()
    got = sorted((row["doc_id"] or 0, row["n_words"], row["n_hit"], row["item_ids"]) for row in rows)
    assert got == [(0, 2, 0, []), (0, 3, 3, ["8"]), (3, 1, 1, ["8"]), (3, 1, 1, ["8"])]
    assert decontamination.contamination(docs.limit(0), items).collect() == []
    assert {row["n_hit"] for row in decontamination.contamination(docs, items.limit(0)).collect()} == {0}
