"""Each operator applied to a folder of tables, with production settings.

The folder holds ``documents``, ``pages``, ``embeddings`` and ``labels`` as Parquet. The
environment variable ``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlake.llm import (
    decontamination,
    extraction,
    hosts,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    ranking,
    runs,
    token_counts,
    topk,
)

# Addresses whose verdict is settled: verdict, host, start of the path.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; each piece with a checksum of its ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and whether they are more than 512."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, trusting those labelled good and not toxic."""
    return quality.quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules, else by its host's reputation.

    The number in a page's path is the document made from it; the document's label is the page's outcome.
    """
    pages = table(spark, folder, "pages")
    bad = (F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(bad.cast("int")).alias("bad"))
    number = F.regexp_extract(hosts.split_url(F.col("url"))[1], r"/(\d{1,18})(?:\D|$)", 1)
    made = pages.select("page_id", F.nullif(number, F.lit("")).cast("bigint").alias("doc_id"))
    outcomes = made.join(labels, "doc_id").groupBy("page_id").agg(F.max("bad").alias("bad"))
    return hosts.judge(pages, outcomes, URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language.identify_held_out(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others."""
    return topk.nearest(table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract(table(spark, folder, "pages"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.75 of their word shingles."""
    return jaccard.similar_documents(table(spark, folder, "documents"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture with source weights 1, 2, 3 takes of each document."""
    return mixing.mixture(table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark items, 10 words in a row, and a digest of the items' ids."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def document_runs(documents: DataFrame) -> DataFrame:
    """Each document's runs of repeated words: their number, the one that repeats most often, and
    digests of all runs and of the text without the repeats."""
    found = runs.without_runs(documents)
    kind = found.schema["runs"].dataType.elementType.simpleString()
    # Of runs that repeat equally often, the first one stays.
    most = F.aggregate(
        "runs",
        F.lit(None).cast(kind),
        lambda best, run: F.when(best.isNotNull() & (run.length * best.period <= best.length * run.period), best).otherwise(run),
    )
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start.cast("string"), run.length.cast("string"), run.period.cast("string")), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match every benchmark item best."""
    return ranking.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
