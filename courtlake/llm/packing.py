"""Packing tokenized documents into training sequences with a steady mixture of sources."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.llm.storage import materialize
from courtlake.llm.tokens import WordIds, kept
from courtlake.llm.words import slices

# Running totals are taken in two levels, so that no task sorts more than one row per GROUP.
GROUP = 4096


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int) -> DataFrame:
    """The documents' token ids, each followed by ``end_id``, in segments of up to ``longest`` ids.

    Columns: doc_id, source, start (ids of the document before the segment), length,
    doc_tokens, ids (little-endian unsigned 32-bit). A null text counts as empty.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, ids binary"
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(WordIds, spec)
        for rows, texts in slices(batches):
            encoded = [ids + end for ids in encoder([text.decode() for text in texts])]
            cuts = [(i, at) for i, ids in enumerate(encoded) for at in range(0, len(ids) // 4, longest)]
            owner = pa.array([i for i, _ in cuts], pa.int64())
            parts = [encoded[i][4 * at : 4 * (at + longest)] for i, at in cuts]
            yield pa.record_batch(
                [
                    rows.column("doc_id").take(owner),
                    rows.column("source").take(owner),
                    pa.array([at for _, at in cuts], pa.int64()),
                    pa.array([len(part) // 4 for part in parts], pa.int64()),
                    pa.array([len(encoded[i]) // 4 for i, _ in cuts], pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                names=["doc_id", "source", "start", "length", "doc_tokens", "ids"],
            )

    columns = [F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text").cast("string")]
    return documents.select(*columns).mapInArrow(encode, schema)


def before(total: Column, by: list[str], order: list[str]) -> Column:
    """The sum of ``total`` over the earlier rows of the same ``by``."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(window), F.lit(0))


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    shares: DataFrame | None = None,
    end_id: int = 2,
    length: int = 4096,
    sequences_per_window: int = 64,
) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens, sources mixed by ``shares``.

    Each source is a queue of documents, cut to segments of at most one sequence. Deficit
    round-robin serves the queues: a window of ``sequences_per_window`` sequences grants each source its
    share of the window's tokens, and the source sends segments as long as its
    grants cover them. What is left over stays with the source for the next window. A
    segment that ends ``e`` tokens into its queue is therefore sent in window
    ``ceil(e / grant)``, which running totals give for all queues at once, across all
    partitions. Served segments are laid end to end and cut at sequence ends, so only
    the very last sequence can have padding.

    ``shares`` has columns source and share (relative weights, above 0). By default each
    source's share is its part of all tokens, so that no queue runs dry before the others.
    With other shares, the remaining sources fill the windows after a queue has run dry;
    sources that ``shares`` doesn't name come last.

    Returns one row per piece: doc_id, source, start, length, doc_tokens, ids,
    sequence_id, offset. A null text is packed as an empty one, a null source is a source
    of its own, repeated rows are packed each, and no documents give no pieces.
    """
    segments = materialize(
        tokenize(documents, tokenizer_file, end_id, length)
        .withColumn("segment", F.monotonically_increasing_id())
        .withColumn("block", F.shiftright("segment", 33))
    )
    sizes = segments.select("segment", "block", "length", F.coalesce("source", F.lit("")).alias("queue"), F.col("source").isNull().alias("unnamed"))
    queue = ["queue", "unnamed"]
    blocks = sizes.groupBy(*queue, "block").agg(F.sum("length").alias("size"))
    blocks = blocks.withColumn("earlier", before(F.col("size"), queue, ["block"])).drop("size")
    # Joined to the few blocks, not to the segments, of which one source can hold a large part.
    blocks = blocks.join(_grants(sizes, shares, length * sequences_per_window), queue)
    served = (
        sizes.withColumn("end", before(F.col("length"), [*queue, "block"], ["segment"]) + F.col("length"))
        .join(blocks, [*queue, "block"])
        .withColumn("end", F.col("end") + F.col("earlier"))
        .withColumn("window", F.when(F.col("grant") > 0, F.ceil(F.col("end") / F.col("grant"))).otherwise(F.lit(1 << 62)))
        .select("segment", "window", "length", *queue, "end")
    )
    windows = _starts(served.groupBy("window").agg(F.sum("length").alias("size")))
    placed = served.join(windows, "window").select(
        "segment", (F.col("first") + before(F.col("length"), ["window"], [*queue, "end"])).alias("place")
    )
    return _cut(segments.join(placed, "segment"), length)


def _grants(sizes: DataFrame, shares: DataFrame | None, window_tokens: int) -> DataFrame:
    """Tokens that each queue may send in a window."""
    queues = sizes.groupBy("queue", "unnamed").agg(F.sum("length").alias("share"))
    if shares is not None:
        named = shares.select(
            F.coalesce("source", F.lit("")).alias("queue"), F.col("source").isNull().alias("unnamed"), F.col("share").cast("double")
        )
        queues = queues.drop("share").join(named, ["queue", "unnamed"], "left").fillna(0.0, ["share"])
    total = queues.agg(F.sum("share").alias("all"))
    return queues.join(F.broadcast(total)).select(  # one row
        "queue", "unnamed", (F.col("share") / F.col("all") * window_tokens).alias("grant")
    )


def _starts(windows: DataFrame) -> DataFrame:
    """The tokens before each window (column first), from the windows' sizes."""
    grouped = windows.withColumn("group", F.floor(F.col("window") / GROUP))
    groups = grouped.groupBy("group").agg(F.sum("size").alias("group_size"))
    groups = groups.select("group", before(F.col("group_size"), [], ["group"]).alias("earlier"))
    return grouped.join(groups, "group").select(
        "window", (F.col("earlier") + before(F.col("size"), ["group"], ["window"])).alias("first")
    )


def _cut(placed: DataFrame, length: int) -> DataFrame:
    """Cut segments where a sequence ends; a segment is no longer than a sequence."""
    room = length - F.col("place") % length
    head = F.least(F.col("length"), room)

    def piece(skip: Column, size: Column) -> Column:
        place = F.col("place") + skip
        return F.struct(
            (F.col("start") + skip).alias("start"),
            size.alias("length"),
            F.col("doc_tokens"),
            F.substring("ids", (4 * skip + 1).cast("int"), (4 * size).cast("int")).alias("ids"),
            F.floor(place / length).alias("sequence_id"),
            (place % length).alias("offset"),
        )

    parts = F.array(piece(F.lit(0).cast("bigint"), head), piece(head, F.col("length") - head))
    return (
        placed.select("doc_id", "source", F.explode(parts).alias("piece"))
        .select("doc_id", "source", "piece.*")
        .filter(F.col("length") > 0)
    )
