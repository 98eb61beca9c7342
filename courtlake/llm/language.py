"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.llm.words import slices

FEATURES = 1 << 13
LENGTHS = (1, 2, 3, 4)
UNKNOWN = "und"
BATCH = 128


def spectrum(text: str) -> np.ndarray:
    """Which hashed character n-grams of 1 to 4 characters the text has, scaled to length 1."""
    letters = np.frombuffer(text.lower().encode("utf-32-le"), dtype=np.uint32)
    present = np.zeros(FEATURES, dtype=np.float32)
    gram = np.zeros(len(letters), dtype=np.uint32)
    for length in LENGTHS:
        gram = gram[: len(letters) - length + 1] * np.uint32(16777619) + letters[length - 1 :]
        present[(gram * np.uint32(2654435769)) >> np.uint32(32 - 13)] = 1
    norm = np.sqrt(present.sum())
    return present / norm if norm else present


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Kernel ridge regression over landmarks: ``kernel(text, landmarks) @ coefficients``."""

    languages: list[str]
    landmarks: np.ndarray
    coefficients: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The best language of each text, and its part (0 to 1) of the languages' scores."""
        found, scores = [], []
        for start in range(0, len(texts), BATCH):
            batch = texts[start : start + BATCH]
            if not self.languages:
                found += [UNKNOWN] * len(batch)
                scores += [0.0] * len(batch)
                continue
            votes = np.clip(np.stack(list(map(spectrum, batch))) @ self.landmarks.T @ self.coefficients, 0, 1)
            best = votes.argmax(axis=1)
            total = np.maximum(votes.sum(axis=1), 1e-9)
            for text, which, vote in zip(batch, best, votes.max(axis=1) / total, strict=True):
                known = has_letter(text)
                found.append(self.languages[which] if known else UNKNOWN)
                scores.append(float(min(vote, 1.0)) if known else 0.0)
        return found, scores


def train(labelled: DataFrame, per_language: int = 400, landmarks_per_language: int = 48, ridge: float = 1e-3) -> LanguageModel:
    """Learn from up to ``per_language`` texts of each non-null ``lang``, chosen by hash.

    The kernel of two texts is the part of their n-grams that both have. The Nyström
    method stands for the kernel matrix by its columns at a few landmark texts
    of each language; one ridge regression per language learns that language against the rest.
    """
    schema = "lang string, features binary"

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            packed = [np.packbits(spectrum(text.decode()) > 0).tobytes() for text in texts]
            yield pa.record_batch([rows.column("lang"), pa.array(packed, pa.binary())], names=["lang", "features"])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    chosen = (
        labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= per_language)
        .select("lang", "text")
    )
    rows = sorted(map(tuple, chosen.mapInArrow(featurize, schema).collect()))  # 1 kB for each text
    if not rows:
        return LanguageModel([], np.zeros((0, FEATURES)), np.zeros((0, 0)))
    known = np.array([lang for lang, _ in rows])
    texts = np.stack([np.unpackbits(np.frombuffer(bits, dtype=np.uint8)) for _, bits in rows]).astype(np.float32)
    texts /= np.sqrt(texts.sum(axis=1, keepdims=True))
    languages = sorted(set(known.tolist()))
    landmarks = texts[np.concatenate([np.flatnonzero(known == lang)[:landmarks_per_language] for lang in languages])]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    inputs = texts @ landmarks.T @ project
    targets = (known[:, None] == np.array(languages)).astype(np.float64)
    weights = np.linalg.solve(inputs.T @ inputs + ridge * len(texts) * np.eye(inputs.shape[1]), inputs.T @ targets)
    return LanguageModel(languages, landmarks, (project @ weights).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score.

    ``und`` with score 0 stands for a null text, one without a letter, or a model that
    has learned nothing. Equal texts get equal answers.
    """
    schema = "doc_id bigint, lang_pred string, score double"

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            found, scores = model.predict([text.decode() for text in texts])
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third of them, by the hash of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_held_out(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, then identify all documents."""
    model = train(documents.filter(~held_out()))
    found = identify(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
