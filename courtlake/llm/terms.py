"""Search terms or words of many texts at once, as 64-bit hashes in numpy arrays.

A term is a run of ASCII letters, ASCII digits and characters beyond ASCII. Only A-Z are lower-cased.
A word is a run of anything but ASCII white space, and keeps its case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from courtlake.llm.words import FACTOR, SLICE_BYTES, mixed, pieces

# Text of search items that is held in memory at a time.
ITEM_BYTES = 8 << 20


def byte_codes() -> np.ndarray:
    """A random number for every byte that belongs to terms, the same for both cases of a letter; 0 for others."""
    codes = np.random.default_rng(1).integers(1, 1 << 64, 256, dtype=np.uint64)
    between = [byte for byte in range(128) if not chr(byte).isalnum()]
    codes[between] = 0
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


TERMS = byte_codes()
WORDS = np.random.default_rng(2).integers(1, 1 << 64, 256, dtype=np.uint64)
WORDS[list(b" \t\n\r\v\f")] = 0


def joined(texts: list[bytes]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """The texts in strings of about ``SLICE_BYTES``: each with the numbers of the texts in it and their ends."""
    parts, owners, ends, size = [b""], [], [], 1
    for number, text in enumerate(texts):
        for piece in pieces(text):
            parts.append(piece)
            size += len(piece) + 1
            owners.append(number)
            ends.append(size)
            if size > SLICE_BYTES:
                yield b" ".join(parts) + b" ", owners, ends
                parts, owners, ends, size = [b""], [], [], 1
    if owners:
        yield b" ".join(parts) + b" ", owners, ends


def term_hashes(texts: list[bytes], kind: np.ndarray = TERMS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term (or word, for ``WORDS``) of the texts in order, and each text's number of them.

    A term's hash is a polynomial in its bytes, so all of them come from one running total. Each difference
    in it is divided by the power of ``FACTOR`` that the term begins with.
    """
    found, counts = [np.zeros(0, dtype=np.uint64)], np.zeros(len(texts), dtype=np.int64)
    for text, owners, ends in joined(texts):
        codes = kind[np.frombuffer(text, dtype=np.uint8)]
        inside = codes != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, stops = edges[::2], edges[1::2]
        power = np.cumprod(np.full(len(text), FACTOR))
        codes *= power
        total = np.cumsum(codes)
        inverse = power[len(text) - 1 - starts] * np.uint64(pow(int(FACTOR), -len(text) - 1, 1 << 64))
        found.append(mixed((total[stops - 1] - total[starts - 1]) * inverse))
        np.add.at(counts, owners, np.diff(np.searchsorted(starts, ends), prepend=0))
    return np.concatenate(found), counts


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items (item_id, text) in lists of about ``ITEM_BYTES`` of text, however many there are."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    for block in range(blocks):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
