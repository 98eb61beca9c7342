"""Small tables for the tests, with odd rows among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int, size string"
STEMS = {"en": "the of and tion ing er on an re th".split(), "de": "der die ung keit sch ein ver zu ß ö".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(STEMS[lang], k=dice.randint(1, 4))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    """One document for each text, with ids from 0. ``size`` is a column that no operator asks for."""
    rows = [
        (i, text, "en", sources[i] if sources else f"s{i % 3}", len(text or ""), "clash") for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


# Null, empty, blank, white space of all kinds, special strings of tokenizers, one very long word and a long text.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "tabs\tand\u00a0wide\u3000 spaces \x1c\x1d \x85 end  ",
    "It's  they'll 's ''s 123 4567 ½ x²",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|>end",
    "\x00 zero \x00\x00 and e\u0301 \u0301 accent İI ǅ Σς",
    "x" * 5000,
    "\r\n\r\nline\r\n  indented\n\n\n   deep   \n",
    "日本語のテキスト и русский 😀😀 👩‍👩‍👧",
    prose(1, 9000),
]
