"""Finding text that repeats itself without a break: lines, phrases or words said over and over.

A run is a longest stretch of words in which every word equals the one a period before. Every run holds a
Lyndon word of that length, smaller than all its own endings, in one order of the words or in its reverse. So the longest
Lyndon word at each place, in both orders, gives all periods worth trying.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.passages import agreeing
from courtlake.llm.terms import WORDS, term_hashes
from courtlake.llm.words import FACTOR, mixed, rolling, slices


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each place, by the grouping phase of a linear suffix sort.

    Places are grouped by the Lyndon word known for them, at first their own symbol. Groups are taken from the
    largest down. The nearest place before a member that is in a smaller group goes on with the member's word,
    as often as members follow it, and moves to a new group just above its own.
    """
    size = len(symbols)
    lengths, group = [0] * size, [0] * (size + 1)
    before = list(range(-1, size))  # from each place (counted from 1) towards the nearest one before that still waits
    before[0] = 0
    waiting = list(range(size + 1))
    members, spans, lower, upper = [[]], [0], [0], [0]  # group 0 is below all others
    by_symbol: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols, 1):
        by_symbol.setdefault(symbol, []).append(place)
    for symbol in sorted(by_symbol):
        number = len(members)
        for place in by_symbol[symbol]:
            group[place] = number
        members.append(by_symbol[symbol])
        spans.append(1)
        lower.append(number - 1)
        upper.append(0)
        upper[number - 1] = number
    current = len(members) - 1
    while current:
        span = spans[current]
        own = [place for place in members[current] if group[place] == current]
        members[current] = []
        for place in own:
            lengths[place - 1] = span
            waiting[place] = place - 1
        followed: dict[int, int] = {}
        for place in own:
            found = place
            while waiting[found] != found:
                waiting[found] = waiting[waiting[found]]
                found = waiting[found]
            if found:
                followed[found] = followed.get(found, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, times in followed.items():
            moved.setdefault((-times, group[place]), []).append(place)
        for (times, old), places in sorted(moved.items()):
            number = len(members)
            members.append(places)
            spans.append(spans[old] - times * span)
            lower.append(old)
            upper.append(upper[old])
            lower[upper[old]] = number
            upper[old] = number
            for place in places:
                group[place] = number
        current = lower[current]
    return lengths


def repeating_stretches(hashes: np.ndarray, counts: np.ndarray, width: int, least: int) -> np.ndarray:
    """Stretches of ``least`` words or more in which each word belongs to a sequence of ``width`` words that
    its text has again: a row (first, end) for each. All runs lie within them."""
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    size = max(len(hashes) - width + 1, 0)
    places = np.flatnonzero(owner[:size] == owner[width - 1 :][:size])
    keys = mixed(rolling(hashes, width)[places] + owner[places] * FACTOR)
    order = np.argsort(keys)
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found = places[np.union1d(order[again], order[again + 1])] if len(again) else places[:0]
    # A stretch ends where the next repeated sequence begins behind it, or in another text.
    apart = (np.diff(found) > width) | (owner[found[1:]] != owner[found[:-1]])
    first = np.flatnonzero(np.append(len(found) > 0, apart))
    last = np.append(first[1:], len(found))[: len(first)] - 1
    stretches = np.column_stack([found[first], found[last] + width])
    return stretches[stretches[:, 1] - stretches[:, 0] >= least]


def runs_within(words: np.ndarray, width: int, least: int, times: int) -> set[tuple[int, int, int]]:
    """All runs of ``least`` words or more that hold their period ``times`` times: (start, length, period)."""
    symbols = np.unique(words, return_inverse=True)[1]
    grams, runs = rolling(words, width), set()
    for order in (symbols, -symbols):
        period = np.array(lyndon_lengths(order.tolist()))
        place = np.arange(len(words))
        inside = place + period + width <= len(words)
        place, period = place[inside], period[inside]
        same = grams[place] == grams[place + period]
        place, period = place[same], period[same]
        tried = {}
        for at, q in zip(place.tolist(), period.tolist(), strict=True):
            if at < tried.get(q, 0):
                continue  # within a stretch that was followed from an earlier place
            end = at + q + agreeing(words[at:], words[at + q :])
            start = at - agreeing(words[:at][::-1], words[: at + q][::-1])
            tried[q] = end - q
            if end - start >= max(least, times * q):
                runs.add((start, end - start, q))
    return runs


def without_runs(documents: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Each document's runs, and its text with every run cut down to one period.

    A run has ``least`` words or more and holds its smallest period ``times`` times or more (3 at least); no neighbouring
    word continues it. Words are told apart by case and punctuation. Returns a row for each document: doc_id, n_words, runs
    (start, length and period in words, by start) and text, the words that are left joined by single spaces. A
    word goes if any run holds it after its first period. Null and empty texts have no words and an empty text.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    width = max(least * (times - 2) // times, 1)  # in a run, every sequence of so many words occurs again
    schema = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            hashes, counts = term_hashes(texts, WORDS)
            begins = np.cumsum(counts) - counts
            found: dict[int, list] = {}
            for first, end in repeating_stretches(hashes, counts, width, least).tolist():
                text = int(np.searchsorted(begins, first, side="right")) - 1
                before = first - int(begins[text])
                runs = runs_within(hashes[first:end], width, least, times)
                found.setdefault(text, []).extend((start + before, length, period) for start, length, period in runs)
            kept = []
            for number, text in enumerate(texts):
                words = text.split()
                if runs := found.get(number):
                    runs.sort()
                    keep = np.ones(len(words), dtype=bool)
                    for start, length, period in runs:
                        keep[start + period : start + length] = False
                    words = [words[place] for place in np.flatnonzero(keep).tolist()]
                kept.append(b" ".join(words).decode())
            named = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found.get(i, [])] for i in range(len(texts))]
            columns = [rows.column("doc_id"), pa.array(counts), pa.array(named, kind), pa.array(kept, pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "n_words", "runs", "text"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(search, schema)
