"""Exact near-duplicate detection: documents whose word shingles have a high Jaccard similarity.

Two sets that are similar enough share an element among the first few of each, whichever
order all elements stand in. So only those prefixes are compared (a prefix join).
Documents of the same size with the same prefix are one group, and groups are paired
instead of documents. Members are expanded and verified on their whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.llm.components import connected_components
from courtlake.llm.membership import key_filter, passing
from courtlake.llm.storage import completed, materialize
from courtlake.llm.terms import WORDS, term_hashes
from courtlake.llm.words import mixed, shingle_sets, slices

WIDTH = 5
SKETCH = 1 << 22
SKETCH_PART = 1 << 16
# One in so many of the shingles that similar sets have in common is spare in their prefixes.
SPARE = 25
# Partners that a group is first compared with; all others follow where still needed.
FIRST_PARTNERS = 4


def texts_of(documents: DataFrame) -> DataFrame:
    """Ids and texts alone, in their expected types."""
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def sets_of(texts: list[bytes]) -> list[np.ndarray]:
    """The texts' shingles, with A-Z lower-cased (``bytes.lower`` leaves all other letters alone)."""
    return shingle_sets(*term_hashes([text.lower() for text in texts], WORDS))


def frequency_levels(texts: DataFrame) -> np.ndarray:
    """How common shingles are: a level (rising with the logarithm of the count) for each of
    ``SKETCH`` buckets of shingles, counted over all documents.

    Prefixes list rare shingles first, which keeps passages that many documents share out of
    them. Any order gives right results, so shared buckets cost time only.
    """
    schema = "part int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH, dtype=np.uint8)
        for _, found in slices(batches):
            for shingles in sets_of(found):
                bucket = (shingles & np.uint64(SKETCH - 1)).astype(np.int64)
                counts[bucket] += counts[bucket] < 255
        parts = [counts[i : i + SKETCH_PART] for i in range(0, SKETCH, SKETCH_PART)]
        packed = [zlib.compress(part.tobytes(), 1) for part in parts]
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array(packed, pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
                totals[part] = totals.get(part, np.uint64(0)) + counts.astype(np.uint64)
        levels = [(4 * np.log2(1 + total)).astype(np.uint8).tobytes() for total in totals.values()]
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(levels, pa.binary())], names=["part", "counts"])

    levels = np.zeros(SKETCH, dtype=np.uint8)
    for part, found in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        levels[part * SKETCH_PART : (part + 1) * SKETCH_PART] = np.frombuffer(found, dtype=np.uint8)
    return levels


def spare(size: int, percent: int) -> int:
    """How many shingles more than needed a set of this size lists in its prefix."""
    return percent * size // 100 // SPARE


def prefix(shingles: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, rarest first, of which any set that is at least
    ``percent`` similar has one among its own first ones, and ``spare`` more."""
    size = len(shingles)
    common = levels[(shingles & np.uint64(SKETCH - 1)).astype(np.int64)]
    return shingles[np.argsort(common, kind="stable")[: size - -(-percent * size // 100) + 1 + spare(size, percent)]]


def meeting_places(first: np.ndarray, size: int, shared: np.ndarray, percent: int) -> np.ndarray:
    """Where a set's prefix has shared shingles that it can first meet a similar set at.

    With n spare shingles in both prefixes, similar sets have n + 1 of them in common. The
    smallest set that is similar enough has the fewest spare ones. A set with fewer shared shingles
    than that, such as one that has just a phrase in common with others, meets nothing.
    """
    places = np.flatnonzero(passing(shared, first))
    if len(places) <= spare(-(-percent * size // 100), percent):
        return places[:0]
    return places[places < len(first) - spare(size, percent)]


def fingerprint(shingles: np.ndarray, size: int) -> int:
    """A 64-bit key, equal for equal sets."""
    total = mixed(shingles + np.uint64(size)).sum(dtype=np.uint64)
    return int(total.astype(np.int64))


def shared_shingles(texts: DataFrame, levels: np.ndarray, percent: int) -> np.ndarray:
    """A filter of the shingles that stand in the prefixes of two different sets or more."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in slices(batches):
            sets = [s for s in sets_of(found) if len(s)]
            firsts = [prefix(s, levels, percent) for s in sets]
            tokens = np.concatenate([np.zeros(0, dtype=np.uint64), *firsts])
            keys = np.array([fingerprint(s, 0) for s in sets], dtype=np.int64)
            owners = np.repeat(keys, list(map(len, firsts)))
            yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(owners)], names=["token", "owner"])

    rows = texts.select("text").mapInArrow(prefixes, "token bigint, owner bigint")
    counted = rows.groupBy("token").agg(F.min("owner").alias("least"), F.max("owner").alias("most"))
    return key_filter(counted.filter(F.col("least") < F.col("most")).select("token"))


def document_sets(texts: DataFrame, levels: np.ndarray, shared: np.ndarray, percent: int) -> DataFrame:
    """Each document's set: size, key (equal for equal sets), group (equal for equal size and
    prefix) and the shared shingles of its prefix."""
    schema = "doc_id bigint, size bigint, key bigint, group bigint, tokens array<bigint>, places array<int>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in slices(batches):
            sets = sets_of(found)
            firsts = [prefix(s, levels, percent) if len(s) else s for s in sets]
            places = [meeting_places(first, len(s), shared, percent) for first, s in zip(firsts, sets, strict=True)]
            yield pa.record_batch(
                [
                    rows.column("doc_id"),
                    pa.array(list(map(len, sets)), pa.int64()),
                    pa.array([fingerprint(s, 0) for s in sets], pa.int64()),
                    pa.array([fingerprint(first, len(s)) for first, s in zip(firsts, sets, strict=True)], pa.int64()),
                    pa.array([first[at].view(np.int64) for first, at in zip(firsts, places, strict=True)], pa.list_(pa.int64())),
                    pa.array([at.astype(np.int32) for at in places], pa.list_(pa.int32())),
                ],
                names=[field.split()[0] for field in schema.split(", ")],
            )

    return texts.mapInArrow(describe, schema)


def texts_of_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """A text for each set key in the pairs (key, text), read anew from the documents: few
    have a candidate, so this moves far less than carrying every text along."""
    wanted = key_filter(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in slices(batches):
            keys = np.array([fingerprint(s, 0) for s in sets_of(found)], dtype=np.int64)
            yield pa.record_batch([pa.array(keys), rows.column("text")], names=["key", "text"]).filter(pa.array(passing(wanted, keys)))

    known = texts.select("text").dropna().mapInArrow(pick, "key bigint, text string")
    return materialize(known.dropDuplicates(["key"]))  # equal sets, so any of their texts will do


@completed
def verified(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose texts are at least ``percent`` similar."""
    texts = texts_of_pairs(pairs, documents)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left in slices(batches, "left"):
            right = [text.encode() for text in rows.column("right").to_pylist()]
            kept = []
            for a, b in zip(sets_of(left), sets_of(right), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.record_batch([rows.column("a"), rows.column("b")], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("text").alias("left")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(check, "a bigint, b bigint")
    )


def with_reach(postings: DataFrame, percent: int) -> DataFrame:
    """Adds ``reach``, the largest set that can be similar enough through this shingle, and
    drops postings that reach no set at all.

    A set shares no more than the shingles from this one on with a set that it first
    meets here, so the further back a shingle stands, the smaller its partners must be.
    """
    rest = F.col("size") - F.col("place")
    rows = postings.withColumn("reach", F.floor(rest * (100 + percent) / percent + 1e-6) - F.col("size"))
    return rows.filter(100 * F.col("reach") >= percent * F.col("size"))


def can_match(a: str, b: str) -> Column:
    """Whether two postings (or the widest range of several) reach each other's sizes."""
    return (F.col(f"{a}.size") <= F.col(f"{b}.reach")) & (F.col(f"{b}.size") <= F.col(f"{a}.reach"))


def first_pairs(postings: DataFrame, leaders: DataFrame) -> DataFrame:
    """A few partners for each group: from each shared shingle the group with the fewest rarer
    ones. Among edited copies of a text, that is the copy closest to all others."""
    own = F.struct("place", "group", "size", "reach")
    picked = postings.groupBy("token").agg(F.min(own).alias("pick"))
    partners = (
        postings.select("token", own.alias("own"))
        .join(picked, "token")
        .filter((F.col("own.group") != F.col("pick.group")) & can_match("own", "pick"))
        .groupBy(F.col("own.group").alias("group"), F.col("pick.group").alias("partner"))
        .count()
    )
    order = Window.partitionBy("group").orderBy(F.desc("count"), "partner")
    best = partners.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= FIRST_PARTNERS)
    return best.join(leaders.select("group", F.col("leader").alias("a")), "group").join(
        leaders.select(F.col("group").alias("partner"), F.col("leader").alias("b")), "partner"
    ).select("a", "b")


@completed
def remaining_pairs(postings: DataFrame, members: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of sets from different components that could still be similar, but for the known ones.

    ``members`` has key, group, size and component. Components that meet at a shingle are paired
    first, if any of their sets can match, and only then expanded. So a large
    component costs no pairs within itself. Most shingles stay within one component by now, so
    those that don't are found first, and only their postings are joined with the sets.
    """
    spans = members.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    reached = postings.select("token", "group").join(spans, "group").groupBy("token").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    open_tokens = materialize(reached.filter(F.col("least") < F.col("most")).select("token"))
    left = postings.join(open_tokens, "token", "left_semi")
    rows = materialize(left.join(members.select("group", "key", "component"), "group"))
    widest = F.struct(F.min("size").alias("size"), F.max("reach").alias("reach"))
    met = rows.groupBy("token", "component").agg(widest.alias("range"))
    meetings = met.select("token", F.col("component").alias("one"), F.col("range").alias("a_range")).join(
        met.select("token", F.col("component").alias("other"), F.col("range").alias("b_range")), "token"
    ).filter((F.col("one") < F.col("other")) & can_match("a_range", "b_range"))

    def side(name: str, component: str) -> DataFrame:
        return rows.select("token", F.col("component").alias(component), F.struct("key", "size", "reach").alias(name))

    across = (
        meetings.select("token", "one", "other")
        .join(side("a", "one"), ["token", "one"])
        .join(side("b", "other"), ["token", "other"])
        .filter(can_match("a", "b"))
        .select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    )
    own = members.select("group", F.col("key").alias("a"), F.col("component").alias("one")).join(
        members.select("group", F.col("key").alias("b"), F.col("component").alias("other")), "group"
    ).filter(F.col("one") < F.col("other"))
    pairs = across.unionByName(own.select("a", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.distinct().join(known, ["a", "b"], "left_anti")


def labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the component that the links put them in."""
    found = connected_components(links).withColumnRenamed("node", "key")
    return members.drop("component").join(found, "key", "left").withColumn("component", F.coalesce("component", "key"))


@completed
def similar_documents(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Link documents whose word shingles are at least ``percent`` similar, and find what hangs together.

    A document's set has its distinct shingles of five words, A-Z lower-cased; with fewer
    words, the whole sequence is its one shingle. Two documents link when their
    intersection is at least ``percent`` of their union. Returns doc_id, n_shingles and component_id, the smallest
    doc_id that can be reached by links, the document's own included.

    Null and empty texts have no shingles and no links. Repeated rows and equal texts link like any
    others. The component of rows without an id is null unless others in it have ids.
    """
    texts = texts_of(documents)
    levels = frequency_levels(texts)
    sets = materialize(document_sets(texts, levels, shared_shingles(texts, levels, percent), percent))
    filled = sets.filter(F.col("size") > 0)
    members = materialize(filled.groupBy("key").agg(F.min("group").alias("group"), F.min("size").alias("size")))
    leaders = members.groupBy("group").agg(F.min("key").alias("leader"))
    held = filled.filter(F.size("tokens") > 0).select("key", "group", "size", "tokens", "places").dropDuplicates(["key"])
    postings = (
        held.join(leaders.select(F.col("leader").alias("key")), "key", "left_semi")
        .select("group", "size", F.explode(F.arrays_zip("tokens", "places")).alias("at"))
        .select("group", "size", F.col("at.tokens").alias("token"), F.col("at.places").alias("place"))
    )
    postings = materialize(with_reach(postings, percent))
    within = members.join(leaders, "group").filter(F.col("key") != F.col("leader")).select(F.col("key").alias("a"), F.col("leader").alias("b"))
    first = materialize(first_pairs(postings, leaders).unionByName(within).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = verified(first, texts, percent)
    rest = remaining_pairs(postings, labelled(members, links), first)
    links = links.unionByName(verified(rest, texts, percent))
    components = labelled(members, links).select("key", "component")
    named = filled.select("key", "doc_id").join(components, "key")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = components.join(names, "component").select("key", "component_id")
    empty = sets.filter(F.col("size") == 0).select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.join(ids, "key").select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(empty)
