"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtlake.llm.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1 << 16
TOLERANCE = 1e-9
# Rounds of closing the gap that rounding leaves.
CLOSER = 3


def source_key(source: str = "source") -> Column:
    """A source as a text that is never null and sorts by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("~"))


def targets(totals: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Each source's target size: its weight's share of all sizes, up to ``most`` times its own.

    ``totals`` has columns key and source_size. Sources take ``weights`` in turn, in the
    order of their keys. What a source can't take is shared by the others by weight: sources
    are filled in the order in which they reach their limit, until the level of the rest fits all that is left.
    """
    place = F.row_number().over(Window.orderBy("key")) - 1  # one row for each source
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    rows = rows.withColumn("reached", F.col("limit") / F.col("weight"))
    order = Window.orderBy("reached", "key")
    filled = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
    level = F.max(F.when(F.col("level") <= F.col("reached"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(level, F.col("reached")) * F.col("weight"))
    return rows.select("key", "source_size", target.alias("target"))


def balance(cells: DataFrame, margins: Sequence[str]) -> DataFrame:
    """How often to take the documents of each cell, so that sizes meet all targets.

    A cell is a combination of margin values with the total ``size`` of its documents. For every margin
    ``m``, ``target_m`` is what all cells with its value of ``m`` should add up to.

    Of all rates that meet the targets, the ones closest to 1 by relative entropy over tokens
    are exponentials of a sum of multipliers, one for each margin value. The multipliers maximise
    a concave dual; each Newton iteration sums the sizes at the present rates over the
    cells and moves every multiplier by gradient over curvature. Adds ``rate``.
    """
    rates = materialize(cells.withColumn("tilt", F.lit(0.0)))
    while True:
        for margin in margins:
            now = rates.groupBy(margin).agg(F.sum(F.col("size") * F.exp("tilt")).alias("now"))
            step = F.when(F.col("now") > 0, F.col(f"target_{margin}") / F.col("now") - 1).otherwise(0.0)
            rates = rates.join(now, margin).withColumn("step", step).withColumn("tilt", F.col("tilt") + F.col("step")).drop("now")
        rates = materialize(rates)
        if (rates.agg(F.max(F.abs("step"))).first()[0] or 0.0) <= TOLERANCE:
            return rates.withColumn("rate", F.exp("tilt")).drop("tilt", "step")
        rates = rates.drop("step")


def copies(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many copies of each document the mixture takes.

    Needs columns row (unique), source and text; keeps row, doc_id and adds size (words), source_size,
    target (of the source), taken (words taken, repeats counted) and copies (0 to ``most``).
    A source's documents get the rate's whole part as copies. One more goes to some of them, in
    a random but repeatable order, until the source's target is met.

    A null source is a source of its own. A null or empty text has size 0. No documents give no rows.
    """
    sizes = materialize(
        documents.select(
            "row",
            "doc_id",
            source_key().alias("key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.xxhash64("doc_id", F.lit("mixture")).alias("dice"),
        )
    )
    goals = targets(sizes.groupBy("key").agg(F.sum("size").alias("source_size")), weights, most)
    cells = balance(goals.select("key", F.col("source_size").alias("size"), "source_size", F.col("target").alias("target_key")), ["key"])
    rates = cells.select("key", "source_size", F.col("target_key").alias("target"), F.least("rate", F.lit(float(most))).alias("rate"))
    chosen = sizes.join(rates, "key").withColumn("copies", F.floor(F.col("rate") + TOLERANCE).cast("int"))
    for _ in range(CLOSER):
        chosen = materialize(closer(chosen, most))
    return chosen.select("row", "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def closer(chosen: DataFrame, most: int) -> DataFrame:
    """Bring each source closer to its target by one copy more, or less, of some documents.

    Documents are taken in the order of their dice until they make up the gap, which leaves at most
    half of the last one's size. Those larger than the gap are passed over, so that a
    very long document can't spoil the result of the next round.
    """
    gaps = chosen.groupBy("key").agg((F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    gaps = gaps.select("key", F.abs("gap").alias("gap"), F.signum("gap").cast("int").alias("by"))
    fits = (F.col("copies") + F.col("by")).between(0, most) & F.col("size").between(1, F.col("gap"))
    rows = (
        chosen.join(gaps, "key")
        .withColumn("bucket", F.pmod("dice", F.lit(BUCKETS)))
        .withColumn("fitting", F.when(fits, F.col("size")).otherwise(0))
    )
    buckets = rows.groupBy("key", "bucket").agg(F.sum("fitting").alias("fitting"))
    buckets = buckets.select("key", "bucket", _before("fitting", ["key"], ["bucket"]).alias("earlier"))
    place = F.col("earlier") + _before("fitting", ["key", "bucket"], ["dice", "row"])
    chosen_now = (F.col("fitting") > 0) & (F.col("place") + F.col("fitting") / 2 < F.col("gap"))
    return (
        rows.join(buckets, ["key", "bucket"])
        .withColumn("place", place)
        .withColumn("copies", F.col("copies") + F.when(chosen_now, F.col("by")).otherwise(0))
        .select(*chosen.columns)
    )


def _before(total: str, by: list[str], order: list[str]) -> Column:
    """The sum of ``total`` over the earlier rows of the same ``by``."""
    window = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(window), F.lit(0))


def mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mixture itself: every document as often as ``copies`` takes it, columns unchanged."""
    whole = F.struct(*documents.columns).alias("document")
    numbered = materialize(documents.select(whole, F.monotonically_increasing_id().alias("row")))
    taken = copies(numbered.select("row", "document.doc_id", "document.source", "document.text"), weights, most)
    return (
        numbered.join(taken.filter(F.col("copies") > 0).select("row", "copies"), "row")
        .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("document.*")
    )


def mixture(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """What the mixture takes of each document, one row for each."""
    columns = documents.select("doc_id", "source", "text").withColumn("row", F.monotonically_increasing_id())
    return copies(columns, weights, most).drop("row")
