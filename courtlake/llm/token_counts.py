"""Token counts of whole documents, for budgets and length limits."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.tokens import TokenCounter, kept, whole_tokens
from courtlake.llm.words import slices

SCHEMA = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every text with a byte-level tokenizer file.

    Most words are tokens of their own. Which vocabulary strings always encode as one
    token is proven once on the driver; executors count those directly and
    merge only the rest. The counts equal the tokenizers library's own.

    A null or empty text has 0 tokens. Repeated rows are counted each; other columns
    are ignored. The file is read on the driver only.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    whole = whole_tokens(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(TokenCounter, spec, whole)
        for rows, texts in slices(batches):
            found = counter([text.decode() for text in texts])
            yield pa.record_batch(
                [
                    rows.column("doc_id"),
                    pa.array(list(map(len, texts)), pa.int64()),
                    pa.array(found, pa.int64()),
                    pa.array([n > limit for n in found]),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, SCHEMA)
