"""Source mixtures: targets, rates and copies."""

from __future__ import annotations

import pytest

from courtlake.llm.mixing import balance, mix, mixture
from tests.llm.rows import ODD_TEXTS, documents, prose


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Shares by weight; what is above a limit is shared again until nothing is."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + i % 3 for i, source in enumerate(order)}
    target, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[source] for source in open_sources)
        full = {source for source in open_sources if left * weights[source] / total > 3 * sizes[source]}
        if not full:
            return target | {source: left * weights[source] / total for source in open_sources}
        target |= {source: 3.0 * sizes[source] for source in full}
        left -= sum(3.0 * sizes[source] for source in full)
        open_sources -= full
    return target


def test_mixture(spark):
    texts = [prose(i, 5 + i % 90) for i in range(600)] + ODD_TEXTS
    sources = [["big", "tiny", "mid", None, "", "Ä"][0 if i % 3 else (i // 3) % 6] for i in range(len(texts))]
    rows = documents(spark, texts, sources)
    found = mixture(rows).collect()
    assert len(found) == len(texts)
    size = {i: len((text or "").encode().split()) for i, text in enumerate(texts)}
    totals = {source: sum(size[i] for i in size if sources[i] == source) for source in set(sources)}
    targets = expected_targets(totals)
    taken = dict.fromkeys(totals, 0)
    for row in found:
        source = sources[row.doc_id]
        assert (row.size, row.source_size) == (size[row.doc_id], totals[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        taken[source] += row.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=25), source
    assert sorted(found) == sorted(mixture(rows).collect())
    mixed = mix(rows)
    assert mixed.columns == rows.columns
    counts = {row.doc_id: row["count"] for row in mixed.groupBy("doc_id").count().collect()}
    assert counts == {row.doc_id: row.copies for row in found if row.copies}


def test_balance_meets_two_margins(spark):
    cells = [("a", "x", 10.0, 30.0, 45.0), ("a", "y", 20.0, 30.0, 35.0), ("b", "x", 30.0, 50.0, 45.0), ("b", "y", 20.0, 50.0, 35.0)]
    rows = balance(spark.createDataFrame(cells, "m string, n string, size double, target_m double, target_n double"), ["m", "n"]).collect()
    for name in ("m", "n"):
        for value in {row[name] for row in rows}:
            own = [row for row in rows if row[name] == value]
            assert sum(row["size"] * row.rate for row in own) == pytest.approx(own[0][f"target_{name}"])


def test_no_documents(spark):
    none = documents(spark, ["a"]).limit(0)
    assert mixture(none).collect() == [] and mix(none).collect() == []
    assert [row.taken for row in mixture(documents(spark, ["", None])).collect()] == [0, 0]
