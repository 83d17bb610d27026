"""Mixing sources to target weights.

Every row has a fixed pseudo-random place between 0 and 2^63, the hash of its
id. A source that must shrink keeps the rows below a threshold; one that must
grow repeats all its rows as often as fits and then once more the rows below a
threshold. So a smaller share is always part of a larger one, and a rerun takes
the same rows.

The threshold comes from histograms, not from sorting: sizes are summed by
source and hash bucket, the bucket in which the budget runs out is found, and
only the rows of that bucket are summed again in finer buckets.

Null texts have size 0. Rows with equal ids and equal places are taken or left
together. A null source is a source of its own and comes last. A source of size
0 gets target 0. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, written
from strata.sources.tables import read_table

#: Each refinement splits a bucket in 2^12; two of them place a threshold within a 2^-24th of a source.
BITS = 12
PLACE_BITS = 63


def place(key: Column) -> Column:
    """The row's fixed place, spread evenly over 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(key), 1)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the sources, by code point with null last, the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights)).cast("int") + 1).cast("double"))


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Shares the total size out by weight; what exceeds `max_repeats` times a source's size goes to the others.

    One row per source. With the sources ordered by the level at which they fill up, the common
    level is the first one that the next source can hold.
    """
    order = Window.orderBy("fills_at", "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    most = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("fills_at", most / F.col("weight")).withColumn("level", left / open_weight)
    held = F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))
    common = F.min(held).over(everything)["level"]
    return levels.withColumn("target", F.least(most.cast("double"), F.coalesce(common * F.col("weight"), most.cast("double")))).drop("fills_at", "level")


def _runs_out(sizes: DataFrame, bits: int) -> DataFrame:
    """Per source, the first bucket whose sum goes over the budget, and the budget left before it."""
    bucket = F.shiftright("place", PLACE_BITS - bits)
    sums = sizes.groupBy("source", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
    over = sums.withColumn("upto", upto).where(F.col("upto") > F.col("budget"))
    return over.groupBy("source").agg(F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("size")).alias("left"), "size")).alias("edge"))


def thresholds(sizes: DataFrame, weigh, max_repeats: int = 3) -> DataFrame:
    """How much to take of each source: one row with its size, target, whole repeats and hash threshold.

    `sizes` has source, size and place; `weigh` adds a column weight to the table of sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = targets(weigh(totals), max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(plan.withColumn("repeats", repeats.cast("int")).withColumn("budget", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-plan")
    budgets = plan.select(F.col("source").alias("of"), "budget")
    coarse = written(_runs_out(_with(sizes, budgets), BITS), "mix-edges").select(F.col("source").alias("of"), F.col("edge.left").alias("budget"), F.col("edge.bucket").alias("edge"))
    inside = _with(sizes, coarse).where(F.shiftright("place", PLACE_BITS - BITS) == F.col("edge"))
    fine = _runs_out(inside, 2 * BITS)
    # The last fine bucket is taken if that comes nearer to the target than leaving it.
    last = F.col("edge.bucket") + (F.col("edge.left") * 2 > F.col("edge.size")).cast("long")
    cut = fine.select(F.col("source").alias("of"), F.shiftleft(last, PLACE_BITS - 2 * BITS).alias("below"))
    return written(plan.join(cut, plan["source"].eqNullSafe(cut["of"]), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("below", F.lit(0)).alias("below")), "mix-thresholds")


def _with(sizes: DataFrame, per_source: DataFrame) -> DataFrame:
    return sizes.join(per_source, sizes["source"].eqNullSafe(per_source["of"])).drop("of")


def mix(docs: DataFrame, weigh, key: str = "doc_id", text: str = "text", source: str = "source", max_repeats: int = 3, into: str = "mix") -> DataFrame:
    """All rows with a struct `mix`, or another name, which replaces a column of that name: size, source_size, target and copies, how often the mix takes the row."""
    sizes = written(docs.select(F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"), place(F.col(f"`{key}`")).alias("place")), "mix-sizes")
    plan = thresholds(sizes, weigh, max_repeats).select(F.struct("*").alias("_mix_plan"))
    copies = F.col("_mix_plan.repeats") + (place(docs[f"`{key}`"]) < F.col("_mix_plan.below")).cast("int")
    joined = docs.join(plan, docs[f"`{source}`"].eqNullSafe(F.col("_mix_plan.source")))
    return joined.select(*[docs[f"`{c}`"] for c in docs.columns if c != into], F.struct(
        word_count(docs[f"`{text}`"]).alias("size"), F.col("_mix_plan.source_size"), F.col("_mix_plan.target"), copies.alias("copies")).alias(into))


#: Weights that the sources get in turn.
TURNS = (5.0, 2.0, 1.0)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents, sources weighing 5, 2 and 1 in turn, to the size they have together."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix(docs, lambda sources: cyclic_weights(sources, TURNS))
    return mixed.select("doc_id", "source", "mix.size", "mix.source_size", "mix.target", "mix.copies", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
