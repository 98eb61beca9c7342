"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than the ASCII white space ``\\x20 \\x09-\\x0D``,
which is how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches to about ``SLICE_BYTES`` of text each, so that memory
    doesn't follow the batch size. Gives each slice with its texts as UTF-8 (null: empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start), texts.slice(start, end - start).to_pylist()


def pieces(text: bytes) -> Iterator[bytes]:
    """A text in stretches of about ``SLICE_BYTES``, cut between words."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        end = text.find(b" ", start + SLICE_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def hashed(words: list[bytes]) -> np.ndarray:
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts in order, and each text's number of words."""
    parts, waiting, counts = [], [], []
    for text in texts:
        count = 0
        for piece in pieces(text):
            found = piece.split()
            count += len(found)
            waiting += found
            if len(waiting) > SLICE_BYTES // 4:
                parts.append(hashed(waiting))
                waiting = []
        counts.append(count)
    parts.append(hashed(waiting))
    return np.concatenate(parts), np.array(counts, dtype=np.int64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * FACTOR
    return values ^ (values >> np.uint64(29))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """At each position, the hash of the ``width`` words from there on (fewer at the end)."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    for step in range(min(width, len(hashes))):
        out *= FACTOR
        out[: len(hashes) - step] += hashes[step:]
    return mixed(out)


def shingle_sets(hashes: np.ndarray, counts: np.ndarray, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct ``width``-word shingles, sorted, from the hashes of all words and each text's number of
    them. A text of fewer words has its whole sequence as its one shingle; one without words has none."""
    rolled, sets, start = rolling(hashes, width), [], 0
    for count in counts.tolist():
        if count >= width:
            sets.append(np.unique(rolled[start : start + count - width + 1]))
        elif count:
            sets.append(rolling(hashes[start : start + count], count)[:1] ^ np.uint64(count))
        else:
            sets.append(hashes[:0])
        start += count
    return sets
