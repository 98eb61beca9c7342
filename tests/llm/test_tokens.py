"""Token counts and packed sequences against the tokenizers library."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtlake.llm.packing import pack
from courtlake.llm.token_counts import token_counts
from courtlake.llm.tokens import WordIds, whole_tokens
from tests.llm.rows import ODD_TEXTS, documents, prose

TEXTS = [*ODD_TEXTS, *(prose(i, 30 + 7 * i, "de" if i % 3 else "en") for i in range(60)), ODD_TEXTS[4]]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_equal_the_librarys(spark):
    path = file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts(documents(spark, TEXTS), path, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        count = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (count, len((text or "").encode()), count > 100), text


def test_whole_tokens_are_single_tokens():
    spec = open(file("byte_bpe_50k.json"), encoding="utf-8").read()
    whole = whole_tokens(spec)
    tokenizer = Tokenizer.from_str(spec)
    assert len(whole) > 40_000 and " the" in whole
    assert all(len(tokenizer.encode(text).ids) == 1 for text in whole[::97])


@pytest.mark.parametrize("shares", [None, {"s0": 1.0, "s1": 3.0}])
def test_packing_is_a_round_trip(spark, shares):
    path = file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    sources = [[None, "", "s0", "s1"][i % 4] for i in range(len(TEXTS))]
    wanted = spark.createDataFrame(list(shares.items()), "source string, share double") if shares else None
    pieces = pack(documents(spark, TEXTS, sources), path, wanted, length=512, sequences_per_window=4).collect()
    by_document, by_sequence = {}, {}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
        by_document.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted(by_document[i], key=lambda piece: piece.start)
        assert b"".join(piece.ids for piece in own) == np.array(ids, dtype="<u4").tobytes(), text
        assert {piece.doc_tokens for piece in own} == {len(ids)}
        assert [piece.start for piece in own] == np.cumsum([0, *(piece.length for piece in own[:-1])]).tolist()
    for number, own in by_sequence.items():
        own.sort(key=lambda piece: piece.offset)
        assert [piece.offset for piece in own] == np.cumsum([0, *(piece.length for piece in own[:-1])]).tolist()
        assert sum(piece.length for piece in own) == 512 or number == max(by_sequence)
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_windows_hold_the_shares(spark):
    """Two sources, one with short and one with long documents, at 1 to 3."""
    texts = [prose(i, 900 if i % 2 else 40) for i in range(400)]
    shares = spark.createDataFrame([("short", 1.0), ("long", 3.0)], "source string, share double")
    sources = ["long" if i % 2 else "short" for i in range(400)]
    pieces = pack(documents(spark, texts, sources), file("word_bpe_49k.json"), shares, length=256, sequences_per_window=64)
    sent = {}
    for piece in pieces.collect():
        window = sent.setdefault(piece.sequence_id // 64, {"short": 0, "long": 0})
        window[piece.source] += piece.length
    first = sent[0]
    assert abs(first["long"] / (first["long"] + first["short"]) - 0.75) < 0.03


def test_no_documents(spark):
    none = documents(spark, ["x"]).limit(0)
    assert pack(none, file("word_bpe_49k.json")).collect() == []
    assert token_counts(none, file("byte_bpe_50k.json")).collect() == []


def test_repeatable(spark):
    rows = documents(spark, TEXTS[:40])
    key = lambda piece: (piece.sequence_id, piece.offset, piece.doc_id, piece.start, zlib.crc32(piece.ids))
    first, second = (sorted(map(key, pack(rows, file("word_bpe_49k.json"), length=256).collect())) for _ in range(2))
    assert first == second


def test_words_share_the_ids_of_their_letters():
    """Case and marks at the end cost no further call of the library, and the ids stay its own."""
    spec = open(file("word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer, encoder = Tokenizer.from_str(spec), WordIds(spec)
    texts = ["Größe größe, GRÖSSE. größe!? größe's größe'S", "it's (it) it-is it_is 1it it1 ÿ× Àµ ª", "H\u0331 h\u0331 \u0130I ǅ", "", "größe," * 60]
    assert encoder(texts) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes() for text in texts]
    known = len(encoder.parts)
    encoder(["GRÖßE GRÖße, Größe!?"])
    assert len(encoder.parts) == known
    assert encoder([]) == []


def test_remembered_parts_have_one_limit():
    """A worker's memory for words doesn't grow beyond it, and what is still in use stays."""
    spec = open(file("word_bpe_49k.json"), encoding="utf-8").read()
    tokenizer, encoder = Tokenizer.from_str(spec), WordIds(spec)
    encoder.remembered = 500
    for start in range(0, 3000, 300):
        # Rare words, made up for the test.
        rare = ["".join(chr(97 + number // 26**k % 26) for k in range(4)) for number in range(start, start + 300)]
        text = f"The {' '.join(rare)}, the {', '.join(rare).title()}."
        assert encoder([text]) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()]
        assert sum(len(held) for held in vars(encoder).values() if isinstance(held, dict)) <= 500
        assert "the" in encoder.parts
