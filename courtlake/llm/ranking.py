"""Ranked search for texts with bit-sliced Bloom signatures.

A group of documents has a table of bits with a column for each document. Every term of a document sets a few bits of its
column, so a query term's rows, combined by AND, show the documents that may hold it. No document
that holds the term is missed. Adding up the terms' weights over these rows bounds each document's score from above. Only
documents whose bound reaches the k-th best score known are read again and scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.llm.membership import key_filter, passing
from courtlake.llm.storage import materialize
from courtlake.llm.terms import item_blocks, term_hashes
from courtlake.llm.words import mixed, slices

# A term is entered again for every number here that its occurrences in the document reach.
LEVELS = (1, 2, 3, 5, 9)
# Rows of bits that an entry sets.
PROBES = 3
# Terms entered before a group of documents is written.
GROUP = 1 << 18
# Signatures have no more bits; in longer texts more terms then seem to occur.
MOST_BITS = 1 << 22


def share(count: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of weight, by its occurrences and the document's relative length."""
    return (1_000_000_000 * count) // (1000 * count + 12 * length)


def relative_length(terms: np.ndarray, documents: int, total: int) -> np.ndarray:
    """A document's length in parts of the mean length, drawn to 100 by three quarters."""
    return 75 + (25 * terms * documents) // total


def probes(terms: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The rows that terms set at a level: an array with a row for each of the ``PROBES``."""
    salts = np.arange(PROBES * level + 1, PROBES * level + PROBES + 1, dtype=np.uint64)
    return (mixed(terms[None, :] + salts[:, None] * np.uint64(0x5851F42D4C957F2D)) % np.uint64(bits)).astype(np.int64)


def document_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and for every distinct term of a text: the text, the term, its occurrences."""
    hashes, counts = term_hashes(texts)
    bits = np.uint64(max(len(texts) - 1, 1).bit_length())
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    order = np.argsort((owner << (np.uint64(64) - bits)) | (hashes >> bits))
    owner, hashes = owner[order], hashes[order]
    first = np.flatnonzero(np.append(len(hashes) > 0, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
    return counts, owner[first].astype(np.int64), hashes[first], np.diff(first, append=len(hashes))


@dataclass
class Queries:
    """A block of items: ``terms`` are the distinct ones, sorted. Item i has the terms ``words[i]`` (numbers in
    ``terms``), each as often as ``repeats[i]`` says."""

    terms: np.ndarray
    words: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, items: list[Row]) -> Queries:
        counts, owner, hashes, repeats = document_terms([(item["text"] or "").encode() for item in items])
        terms, words = np.unique(hashes, return_inverse=True)
        cuts = np.searchsorted(owner, np.arange(1, len(counts)))
        return cls(terms, np.split(words, cuts)[: len(items)], np.split(repeats, cuts)[: len(items)])


def build_signatures(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """Store the documents' signatures in groups of similar size, and how many documents of a group hold each of ``terms``.

    Documents without terms have none. Sizes rise by a factor of 2, so an entry has 16 to 32 bits.
    """
    schema = "doc_ids array<bigint>, lengths binary, bits bigint, signature binary, terms array<bigint>, holders array<bigint>"
    names = [field.split()[0] for field in schema.split(", ")]

    def packed(parts: list[tuple], bits: int) -> pa.RecordBatch:
        ids = pa.concat_arrays([part[0] for part in parts])
        lengths = np.concatenate([part[1] for part in parts])
        sizes = np.array([len(part[1]) for part in parts])
        columns = [part[2] + before for part, before in zip(parts, np.cumsum(sizes) - sizes, strict=True)]
        column, term, count = np.concatenate(columns), *(np.concatenate([part[i] for part in parts]) for i in (3, 4))
        table = np.zeros((bits, len(lengths)), dtype=bool)
        for level, least in enumerate(LEVELS):
            reached = count >= least
            table[probes(term[reached], level, bits), column[reached]] = True
        at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
        held = np.bincount(at[terms[at] == term]) if len(terms) else np.zeros(0, dtype=np.int64)
        found = np.flatnonzero(held)
        signature = np.packbits(table, axis=1).tobytes()
        values = [ids.to_pylist(), lengths.astype(np.int64).tobytes(), bits, signature, found, held[found]]
        return pa.record_batch([pa.array([value], field.type) for value, field in zip(values, arrow, strict=True)], names=names)

    whole, many = pa.int64(), pa.list_(pa.int64())
    arrow = pa.schema(list(zip(names, [many, pa.binary(), whole, pa.binary(), many, many], strict=True)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        entered: dict[int, int] = {}
        for rows, texts in slices(batches):
            counts, owner, term, count = document_terms(texts)
            entries = sum(np.bincount(owner[count >= least], minlength=len(texts)) for least in LEVELS)
            doublings = np.ceil(np.log2(np.maximum(entries, 4))).astype(np.int64)
            bits = np.minimum(16 * 2**doublings, MOST_BITS)
            for size in np.unique(bits[entries > 0]).tolist():
                chosen = np.flatnonzero((bits == size) & (entries > 0))
                mine = np.isin(owner, chosen)
                own = np.searchsorted(chosen, owner[mine])
                waiting.setdefault(size, []).append((rows.column("doc_id").take(pa.array(chosen)), counts[chosen], own, term[mine], count[mine]))
                entered[size] = entered.get(size, 0) + len(own)
                if entered[size] >= GROUP:
                    yield packed(waiting.pop(size), size)
                    del entered[size]
        for size, parts in waiting.items():
            yield packed(parts, size)

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return materialize(texts.mapInArrow(sign, schema))


@dataclass
class Scoring:
    """What scores depend on besides a document: its corpus' size and the weight of every query term."""

    documents: int
    total: int
    weights: np.ndarray

    @classmethod
    def of(cls, signatures: DataFrame, terms: np.ndarray) -> Scoring:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = [np.frombuffer(part, dtype=np.int64) for batch in batches for part in batch.column("lengths").to_pylist()]
            yield pa.record_batch([pa.array([sum(map(len, sizes))]), pa.array([int(sum(map(np.sum, sizes)))])], names=["documents", "total"])

        rows = signatures.select("lengths").mapInArrow(count, "documents bigint, total bigint")
        documents, total = (value or 0 for value in rows.agg(F.sum("documents"), F.sum("total")).first())
        held = signatures.select(F.explode(F.arrays_zip("terms", "holders")).alias("at")).groupBy("at.terms").agg(F.sum("at.holders"))
        holders = np.zeros(len(terms), dtype=np.int64)
        for term, count in held.collect():  # one row for each term of the block at most
            holders[term] = count
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in holders.tolist()]
        return cls(documents, total, np.array(weights, dtype=np.int64))


def bounds(row: dict, queries: Queries, scoring: Scoring) -> Iterator[np.ndarray]:
    """For each query, upper bounds of the scores of a group's documents."""
    lengths = np.frombuffer(row["lengths"], dtype=np.int64)
    table = np.frombuffer(row["signature"], dtype=np.uint8).reshape(row["bits"], -1)
    size = relative_length(lengths, scoring.documents, scoring.total)
    # Up to a level a term occurs less often than the next one asks for; above the last, no share reaches 1,000,000.
    most = [share(after - 1, size) for after in LEVELS[1:]] + [np.full(len(size), 1_000_000)]
    steps = np.diff(np.stack(most), axis=0, prepend=0).astype(np.float64)
    rows = [probes(queries.terms, level, row["bits"]) for level in range(len(LEVELS))]
    for words, repeats in zip(queries.words, queries.repeats, strict=True):
        bound = np.zeros(len(lengths))
        weights = (scoring.weights[words] * repeats).astype(np.float64)
        for level, step in enumerate(steps):
            present = np.bitwise_and.reduce(table[rows[level][:, words]], axis=0)
            filled = present.any(axis=1)
            if not filled.any():
                break
            words, weights, present = words[filled], weights[filled], present[filled]
            bound += step * (weights @ np.unpackbits(present, axis=1, count=len(lengths)))
        yield bound  # whole numbers below 2**53, so exact


def best_bounds(signatures: DataFrame, queries: Queries, scoring: Scoring, k: int) -> DataFrame:
    """Each task's ``k`` documents with the highest bounds for each query: item, doc_id, bound."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in queries.words]
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.array([-1 if i is None else i for i in row["doc_ids"]], dtype=np.int64)
                named = np.array([i is not None for i in row["doc_ids"]])
                for item, bound in enumerate(bounds(row, queries, scoring)):
                    chosen = np.flatnonzero(named & (bound > (best[item][0].min() if len(best[item][0]) == k else 0)))
                    if len(chosen):
                        bound, found = (np.concatenate(pair) for pair in zip(best[item], (bound[chosen], ids[chosen]), strict=True))
                        top = np.argsort(-bound, kind="stable")[:k]
                        best[item] = bound[top], found[top]
        item = np.repeat(np.arange(len(best)), [len(found) for _, found in best])
        columns = [item, *(np.concatenate([np.zeros(0, dtype=kind), *(pair[i] for pair in best)]) for i, kind in ((1, np.int64), (0, float)))]
        yield pa.record_batch([pa.array(column) for column in columns], names=["item", "doc_id", "bound"])

    return signatures.mapInArrow(search, "item bigint, doc_id bigint, bound double")


def reaching(signatures: DataFrame, queries: Queries, scoring: Scoring, least: np.ndarray) -> DataFrame:
    """All documents whose bound reaches the query's least score: item, doc_id."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [np.flatnonzero(bound >= score) for bound, score in zip(bounds(row, queries, scoring), least, strict=True)]
                item = np.repeat(np.arange(len(found)), list(map(len, found)))
                number = np.concatenate([np.zeros(0, dtype=np.int64), *found])
                ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(number))
                yield pa.record_batch([pa.array(item), ids], names=["item", "doc_id"])

    return signatures.mapInArrow(search, "item bigint, doc_id bigint").dropna()


def exact_scores(documents: DataFrame, wanted: DataFrame, queries: Queries, scoring: Scoring) -> DataFrame:
    """The scores of the wanted pairs (item, doc_id) from the documents' whole texts: item, doc_id, score."""
    by_document = materialize(wanted.groupBy("doc_id").agg(F.collect_set("item").alias("items")))  # one block of items at most
    ids = key_filter(by_document.select("doc_id"))

    @F.pandas_udf("boolean")
    def listed(found: pd.Series) -> pd.Series:
        return pd.Series(passing(ids, found.to_numpy(dtype=np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            counts, owner, term, count = document_terms(texts)
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            size = relative_length(counts, scoring.documents, scoring.total)
            found = []
            for number, (doc_id, items) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("items").to_pylist(), strict=True)):
                own = slice(cuts[number], cuts[number + 1])
                at = np.minimum(np.searchsorted(queries.terms, term[own]), len(queries.terms) - 1)
                known = queries.terms[at] == term[own]
                values = np.zeros(len(queries.terms), dtype=np.int64)
                values[at[known]] = scoring.weights[at[known]] * share(count[own][known], size[number])
                found += [(item, doc_id, int(values[queries.words[item]] @ queries.repeats[item])) for item in items]
            columns = zip(*found, strict=True) if found else [[]] * 3
            yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], names=["item", "doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).dropna().filter(listed("doc_id"))
    return texts.join(by_document, "doc_id").mapInArrow(score, "item bigint, doc_id bigint, score bigint").filter(F.col("score") > 0)


def top(rows: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` rows of each item with the highest value, smaller ids first among equal ones, with their rank."""
    order = Window.partitionBy("item").orderBy(F.desc(value), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def best_documents(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best, with exact scores: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it, and counts less the longer the document
    is. Items have as many rows as documents score above 0, up to ``k``; equal scores go to the smaller doc_id.
    Null and empty texts match nothing. Documents without an id count in the statistics but aren't
    listed; rows that share an id are ranked each. So are repeated items.
    """
    found = None
    for block in item_blocks(items.select("item_id", F.col("text").cast("string").alias("text"))):
        part = _best_for_block(documents, block, dict(items.dtypes)["item_id"], k)
        found = part if found is None else found.unionByName(part)
    return found


def _best_for_block(documents: DataFrame, items: list[Row], id_type: str, k: int) -> DataFrame:
    spark = documents.sparkSession
    known = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(items)], f"item bigint, item_id {id_type}")
    queries = Queries.of(items)
    signatures = build_signatures(documents, queries.terms)
    scoring = Scoring.of(signatures, queries.terms)
    several = 4 * k  # the best bounds aren't always the best scores
    first = materialize(top(best_bounds(signatures, queries, scoring, several), "bound", several).select("item", "doc_id").distinct())
    scored = materialize(exact_scores(documents, first, queries, scoring))
    least = np.ones(len(items))
    for item, score in top(scored, "score", k).filter(F.col("rank") == k).select("item", "score").collect():  # one row an item
        least[item] = score
    rest = reaching(signatures, queries, scoring, least).join(first, ["item", "doc_id"], "left_anti")
    ranked = top(scored.unionByName(exact_scores(documents, rest, queries, scoring)), "score", k)
    return ranked.join(known, "item").select("item_id", "rank", "doc_id", "score")
