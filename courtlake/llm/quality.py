"""Quality rules for documents: counted rules, and likeness to trusted documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.membership import key_filter, passing
from courtlake.llm.words import rolling, slices, word_hashes

BUCKETS = 1 << 16
GRAM = 4
SYMBOLS = "#*$%&|<>"
SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, score double"
)


def grams(text: bytes) -> np.ndarray:
    """The bucket of every run of ``GRAM`` bytes of the text."""
    letters = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    count = max(len(letters) - GRAM + 1, 0)
    found = np.zeros(count, dtype=np.uint32)
    for step in range(GRAM):
        found = found * np.uint32(257) + letters[step : step + count]
    return (found * np.uint32(2654435769)) >> np.uint32(16)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Every document labelled good and not toxic: doc_id, and learned,
    which is false for the quarter of them that is kept to set the threshold."""
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    return good.select("doc_id").dropna().distinct().withColumn("learned", F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0)


def only(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids. A filter drops nearly all others first, so their texts aren't shuffled."""
    ids = ids.select(F.col("doc_id").cast("bigint"))
    wanted = key_filter(ids)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pc.fill_null(batch.column("doc_id"), 0).to_numpy()
            yield batch.filter(pa.array(passing(wanted, keys)))

    rows = documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(likely, "doc_id bigint, text string").join(ids, "doc_id", "left_semi")


def gram_counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the texts, plus one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for _, texts in slices(batches):
            for text in texts:
                counts += np.bincount(grams(text), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "found"])

    found = documents.select("text").mapInArrow(count, "bucket bigint, found bigint")
    rows = found.groupBy("bucket").agg(F.sum("found").alias("found")).toPandas()  # BUCKETS rows
    counts = np.ones(BUCKETS)
    counts[rows["bucket"]] += rows["found"]
    return counts


def gram_weights(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per bucket, the log of its probability in trusted documents over that in all documents.

    Both are multinomials over the same hashed n-grams with one added to each
    count, so buckets that neither side has seen weigh almost nothing.
    """
    everywhere, known = gram_counts(documents), gram_counts(only(documents, trusted))
    return np.log(known / known.sum()) - np.log(everywhere / everywhere.sum())


def likeness(weights: np.ndarray, text: bytes) -> float:
    """The mean weight of the text's n-grams: its log-likelihood ratio by length."""
    found = grams(text)
    return float(weights[found].mean()) if len(found) else 0.0


def repeated_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its number of words, and of words in a 3-word window that occurs twice or more."""
    hashes, counts = word_hashes(texts)
    windows, marked, start = rolling(hashes, 3), np.zeros(len(hashes) + 2, dtype=bool), 0
    for count in counts.tolist():
        if count > 3:
            own = windows[start : start + count - 2]
            order = np.argsort(own)
            equal = own[order[1:]] == own[order[:-1]]
            if equal.any():
                first = np.concatenate([order[1:][equal], order[:-1][equal]]) + start
                for step in range(3):
                    marked[first + step] = True
        start += count
    sums = np.concatenate([[0], np.cumsum(marked[: len(hashes)])])
    ends = np.cumsum(counts)
    return counts, sums[ends] - sums[ends - counts]


def duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rules' counts and the likeness score of every document."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            words, repeated = repeated_words(texts)
            blanks = [sum(map(text.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))) for text in texts]
            yield pa.record_batch(
                [
                    rows.column("doc_id"),
                    pa.array(words),
                    pa.array([len(text.decode()) - blank for text, blank in zip(texts, blanks, strict=True)], pa.int64()),
                    pa.array([sum(map(text.count, SYMBOLS.encode())) for text in texts], pa.int64()),
                    pa.array(list(map(duplicate_lines, texts)), pa.int64()),
                    pa.array(repeated),
                    pa.array((words < 50) | (100 * repeated > 50 * words)),
                    pa.array([likeness(weights, text) for text in texts], pa.float64()),
                ],
                names=[field.split()[0] for field in SCHEMA.split(", ")],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(counted, SCHEMA)


def quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    trusted_rejected: float = 0.01,
    named_by: str = "doc_id",
) -> DataFrame:
    """Judge every document by counted rules and by its likeness to trusted documents.

    The counted rules fail texts of under 50 words, and those with over half
    of their words in repeated 3-word windows. The rest is judged by the log-likelihood ratio of
    its hashed n-grams between trusted documents and the whole corpus, divided by its
    length. The threshold is the score that ``trusted_rejected`` of the trusted
    documents fall short of, taken from those that the ratio hasn't learned from; the same
    text always gets the same verdict.

    Trusted are all documents that ``labels`` (doc_id, quality,
    toxic) calls good and not toxic; corpus counts cover all documents. Without
    trusted documents, only the counted rules reject. A null or empty text fails them.
    Repeated rows are judged each. The result's doc_id is taken from the column ``named_by``, for
    tables whose own ids are missing or shared.
    """
    trusted = trusted_ids(labels)
    weights = gram_weights(documents, trusted.filter("learned"))
    scores = measure(only(documents, trusted.filter(~F.col("learned"))), weights).filter(~F.col("base_failed"))
    score = F.round("score", 5)  # so the percentile counts a bounded number of values
    threshold = scores.agg(F.percentile(score, F.lit(trusted_rejected))).first()[0]
    passes = F.lit(True) if threshold is None else score >= F.lit(threshold)
    named = documents.select(F.col(named_by).alias("doc_id"), "text")
    return measure(named, weights).withColumn("kept", ~F.col("base_failed") & passes)
