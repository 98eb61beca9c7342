"""Quality rules and language identification."""

from __future__ import annotations

import re

from courtlake.llm.language import identify_held_out
from courtlake.llm.quality import quality_rules, trusted_ids
from tests.llm.rows import ODD_TEXTS, documents, prose

JUNK = ["*** %%% ".join(prose(900 + i, 120).split(" ")) for i in range(20)]
REPEATS = ["same old words " * 40, "a b c\na b c\n\n \nd " + prose(3, 60), "x x x x", "p q r s p q r t " * 9]


def test_quality_rules(spark):
    good = [prose(i, 80 + i) for i in range(150)]
    texts = [*good, *JUNK, *REPEATS, *ODD_TEXTS]
    labels = [(i, 1, 0) for i in range(0, 150, 2)] + [(i, 0, None) for i in range(150, 160)] + [(None, 1, 1)]
    rows = quality_rules(documents(spark, texts), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    found = {row.doc_id: row for row in rows.collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        twice = {window for window in windows if windows.count(window) > 1} if len(words) < 1000 else set()
        repeated = {j + k for j, window in enumerate(windows) if window in twice for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[i]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        if len(words) < 1000:
            assert row.n_repeat_words == len(repeated), text
            assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert sum(found[i].kept for i in range(150)) >= 145
    assert not any(found[i].kept for i in range(150, 170))


def test_every_good_label_is_trusted(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "int(id % 10 > 0) as quality", "cast(null as int) as toxic")
    kinds = dict(trusted_ids(labels).groupBy("learned").count().collect())
    assert sum(kinds.values()) == 27_000 and 6_000 < kinds[False] < 7_500


def test_quality_rules_without_trusted_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    rows = quality_rules(documents(spark, [prose(1, 90), None]), none).collect()
    assert sorted(row.kept for row in rows) == [False, True]
    assert quality_rules(documents(spark, ["a"]).limit(0), none).collect() == []


def test_language_of_held_out_documents(spark):
    texts = [prose(i, 5 + i % 60, "de" if i % 2 else "en") for i in range(300)]
    rows = documents(spark, texts + ODD_TEXTS).selectExpr(
        "doc_id", "text", "source", "case when doc_id < 300 then if(doc_id % 2 = 1, 'de', 'en') end as lang"
    )
    found = {row.doc_id: row for row in identify_held_out(rows).collect()}
    held = [i for i in range(300) if found[i].held_out]
    assert 60 < len(held) < 140
    assert sum(found[i].lang_pred == ("de" if i % 2 else "en") for i in held) >= 0.97 * len(held)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert [found[300 + i].lang_pred for i in range(3)] == ["und"] * 3


def test_language_without_labels(spark):
    rows = documents(spark, ["some text", None]).selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {row.lang_pred for row in identify_held_out(rows).collect()} == {"und"}
