"""Finding test items in training documents with a positional inverted index.

Documents are indexed in segments of a few megabytes. A segment lists where each of its terms stands, so
no term's list grows with the corpus, and a phrase is found within one segment. Lists are intersected from the
phrase's rarest term on: most phrases end there, and long lists are only looked up, never read through.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from courtlake.llm.storage import materialize
from courtlake.llm.terms import item_blocks, term_hashes
from courtlake.llm.words import slices

# Places left free between documents, so that no phrase spans two of them.
GAP = 64


def build_index(documents: DataFrame) -> DataFrame:
    """Store the places of all terms of all documents, a row for each segment.

    ``doc_ids`` and ``sizes`` list the segment's documents and their numbers of terms, ``starts`` the
    place of each one's first term. ``places`` holds the places of the terms in ``terms``, one list after
    another, and ``ends`` where each list ends. Null texts have no terms.
    """
    schema = "segment bigint, doc_ids array<bigint>, sizes array<bigint>, starts array<bigint>, terms binary, ends binary, places binary"

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for rows, texts in slices(batches):
            hashes, counts = term_hashes(texts)
            starts = np.cumsum(counts + GAP) - counts
            places = np.arange(len(hashes)) + np.repeat(starts - np.cumsum(counts) + counts, counts)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], len(hashes) > 0))
            columns = [
                pa.array([segment]),
                pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([starts], pa.list_(pa.int64())),
                pa.array([hashes[last].tobytes()]),
                pa.array([(last + 1).astype(np.int64).tobytes()]),
                pa.array([places[order].astype(np.int64 if places[-1:] >= 1 << 31 else np.int32).tobytes()]),
            ]
            yield pa.record_batch(columns, names=[field.split()[0] for field in schema.split(", ")])
            segment += 1

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    # Writers hold a row group in memory; segments are large, so a few of them make one.
    return materialize(texts.mapInArrow(index, schema), **{"parquet.block.size": 16 << 20})


def segments_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of the index, one in memory at a time."""
    for batch in batches:
        for place in range(batch.num_rows):
            yield batch.slice(place, 1).to_pylist()[0]


@dataclass
class Segment:
    """One row of the index, as arrays."""

    terms: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Segment:
        ends = np.frombuffer(row["ends"], dtype=np.int64)
        size = len(row["places"]) // ends[-1] if len(ends) else 4
        begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        return cls(np.frombuffer(row["terms"], dtype=np.uint64), begins, ends, np.frombuffer(row["places"], dtype=f"i{size}"))

    def lists(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the lists of the wanted terms begin, and their lengths (0 for terms that don't occur)."""
        if not len(self.terms):
            return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        found = self.terms[at] == wanted
        return self.begins[at], np.where(found, self.ends[at] - self.begins[at], 0)


def ragged(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its length, in one array."""
    return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@dataclass
class Phrases:
    """The phrases of a block of items: all runs of ``width`` terms, or whole items of fewer.

    ``terms`` holds the distinct terms, and ``words`` and ``offsets`` each phrase's terms (as numbers
    in ``terms``) and where they stand in it. Short phrases repeat a term to fill their row.
    ``items`` lists who has phrase ``phrases``.
    """

    terms: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    phrases: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[Row], width: int) -> Phrases:
        hashes, counts = term_hashes([(item["text"] or "").encode() for item in items])
        windows = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
        owner = np.repeat(np.arange(len(items)), windows)
        starts = ragged(np.cumsum(counts) - counts, windows)
        lengths = np.minimum(counts, width)[owner]
        offsets = np.minimum(np.arange(width), lengths[:, None] - 1)
        terms, words = np.unique(hashes, return_inverse=True)
        rows = np.column_stack([words[starts[:, None] + offsets], lengths]).reshape(-1, width + 1)
        rows, phrases = np.unique(rows, axis=0, return_inverse=True)
        lengths = rows[:, -1]
        offsets = np.minimum(np.arange(width), lengths[:, None] - 1)
        return cls(terms, rows[:, :-1], offsets, lengths, phrases.ravel(), owner)

    def rarest_first(self, counts: np.ndarray) -> Phrases:
        """The same phrases, each with its terms sorted by how often they occur."""
        order = np.argsort(counts[self.words], axis=1, kind="stable")
        words, offsets = (np.take_along_axis(part, order, axis=1) for part in (self.words, self.offsets))
        by_phrase = np.argsort(self.phrases, kind="stable")
        return Phrases(self.terms, words, offsets, self.lengths, self.phrases[by_phrase], self.items[by_phrase])


def term_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the terms occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for row in segments_of(batches):
            ends = np.frombuffer(row["ends"], dtype=np.int64)
            at = np.searchsorted(listed := np.frombuffer(row["terms"], dtype=np.uint64), terms)
            at = np.minimum(at, max(len(listed) - 1, 0))
            if len(listed):
                total += np.where(listed[at] == terms, np.diff(ends, prepend=0)[at], 0)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["term", "places"])

    rows = index.select("terms", "ends").mapInArrow(count, "term bigint, places bigint")
    counts = np.zeros(len(terms), dtype=np.int64)
    for term, places in rows.groupBy("term").agg(F.sum("places")).collect():  # one row a term of the block at most
        counts[term] = places
    return counts


def occurrences(segment: Segment, phrases: Phrases, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where phrases occur: the phrase's number, the place of its first term, and whether it is exact.

    The places of a phrase's rarest term, less its offset, are the places where the phrase may begin. Each further list
    drops those that have no place within ``slack`` of the term's own.
    """
    begins, sizes = segment.lists(phrases.terms)
    possible = np.flatnonzero((sizes[phrases.words] > 0).all(axis=1))
    rarest = phrases.words[possible, 0]
    phrase = np.repeat(possible, sizes[rarest])
    start = segment.places[ragged(begins[rarest], sizes[rarest])].astype(np.int64) - phrases.offsets[phrase, 0]
    exact = np.ones(len(phrase), dtype=bool)
    used = np.unique(phrases.words[possible])
    # One sorted array of all lists: the term's number in the upper bits, the place in the lower ones.
    lists = np.repeat(used << 40, sizes[used]) + segment.places[ragged(begins[used], sizes[used])]
    for step in range(1, phrases.words.shape[1]):
        if not len(phrase):
            break
        place = start + phrases.offsets[phrase, step]
        term = phrases.words[phrase, step] << 40
        nearest = np.minimum(np.searchsorted(lists, term + np.maximum(place - slack, 0)), len(lists) - 1)
        near = (lists[nearest] >= term + np.maximum(place - slack, 0)) & (lists[nearest] <= term + place + slack)
        if slack:
            same = np.minimum(np.searchsorted(lists, term + place), len(lists) - 1)
            exact &= lists[same] == term + place
        phrase, start, exact = phrase[near], start[near], exact[near]
    return phrase, start, exact


def find_items(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """All places in the indexed documents that hold ``width`` consecutive terms of an item.

    An item of fewer terms must occur whole; one without any is never found. With ``slack``, a
    phrase is also found where each of its terms stands up to so many places from where it belongs, seen from
    the rarest. Phrases of an item that overlap in a document are joined.
    Returns doc_id, item_id, start (term number), n_words and exact, and the document's place in the
    index: segment and number. Repeated documents and items are found each; an item without an id has a null item_id.
    """
    if width + slack > GAP:
        raise ValueError(f"width and slack can be {GAP} together at most")
    found = None
    for block in item_blocks(items.select("item_id", F.col("text").cast("string").alias("text"))):
        part = _find_block(index, block, dict(items.dtypes)["item_id"], width, slack)
        found = part if found is None else found.unionByName(part)
    return found


def _find_block(index: DataFrame, items: list[Row], id_type: str, width: int, slack: int) -> DataFrame:
    phrases = Phrases.of(items, width)
    phrases = phrases.rarest_first(term_counts(index, phrases.terms))
    names = ["segment", "number", "doc_id", "item", "start", "n_words", "exact"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners_begin = np.searchsorted(phrases.phrases, np.arange(len(phrases.lengths) + 1))
        for row in segments_of(batches):
            phrase, start, exact = occurrences(Segment.of(row), phrases, slack)
            owners = np.diff(owners_begin)[phrase]
            item = phrases.items[ragged(owners_begin[phrase], owners)]
            start, exact, length = (np.repeat(part, owners) for part in (start, exact, phrases.lengths[phrase]))
            order = np.lexsort([start, exact, item])
            item, start, exact, end = item[order], start[order], exact[order], (start + length)[order]
            # A new stretch begins where the last one of the same item ended before.
            apart = (item[1:] != item[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > end[:-1])
            first = np.flatnonzero(np.append(len(item) > 0, apart))
            last = np.append(first[1:], len(item))[: len(first)] - 1
            starts = np.array(row["starts"], dtype=np.int64)
            number = np.searchsorted(starts, start[first], side="right") - 1
            ids = pa.array(row["doc_ids"], pa.int64()).take(pa.array(number))
            columns = [np.full(len(first), row["segment"]), number, ids, item[first], start[first] - starts[number]]
            columns += [end[last] - start[first], exact[first]]
            yield pa.record_batch([pa.array(column) for column in columns], names=names)

    schema = "segment bigint, number bigint, doc_id bigint, item bigint, start bigint, n_words bigint, exact boolean"
    known = index.sparkSession.createDataFrame(
        [(number, item["item_id"]) for number, item in enumerate(items)], f"item bigint, item_id {id_type}"
    )
    found = index.select("segment", "doc_ids", "starts", "terms", "ends", "places").mapInArrow(search, schema)
    return found.join(known, "item").select("segment", "number", "doc_id", "item_id", "start", "n_words", "exact")


def contamination(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document stands in test items, and in which.

    Returns a row for each document: doc_id, n_words, n_hit (words inside ``width`` consecutive words of an
    item, or inside a whole shorter item), n_items, item_ids (sorted as text) and
    contaminated. Null and empty documents have no words; without items nothing is hit. Rows are
    judged one by one, also with null or shared ids. Items without an id hit words, but aren't counted or named.
    """
    index = build_index(documents)
    found = find_items(index, items, width)
    span = F.struct("start", (F.col("start") + F.col("n_words")).alias("end"))
    hits = found.groupBy("segment", "number").agg(
        F.array_sort(F.collect_set(span)).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    # Words covered by spans that may overlap: each adds what lies behind the ends so far.
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("reached")),
        lambda done, span: F.struct(
            (done.words + F.greatest(span.end - F.greatest(span.start, done.reached), F.lit(0))).alias("words"),
            F.greatest(done.reached, span.end).alias("reached"),
        ),
        lambda done: done.words,
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("number", "document"))
    hit = F.coalesce(covered, F.lit(0).cast("bigint"))
    names = F.coalesce("item_ids", F.array().cast("array<string>"))
    return rows.join(hits, ["segment", "number"], "left").select(
        F.col("document.doc_ids").alias("doc_id"),
        F.col("document.sizes").alias("n_words"),
        hit.alias("n_hit"),
        F.size(names).cast("bigint").alias("n_items"),
        names.alias("item_ids"),
        (hit > 0).alias("contaminated"),
    )
