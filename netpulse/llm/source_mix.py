"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netpulse.llm.components import written
from netpulse.llm.text import WORD
from netpulse.operators.util import small_side

# A document's place is a 42-bit hash, narrowed 14 bits at a time.
LEVEL_BITS = 14
LEVELS = 3
# A source is filled further while this part of its target is missing and a document fits.
NEAR = 0.0005
# Limits of size and place: a document within any pair of them is taken once more.
NO_LIMITS = "cast(array() as array<struct<most: double, below: bigint>>)"


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """(source, weight): the distinct sources in code-point order, null last, weigh ``weights`` in turn."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    at = (F.row_number().over(order) - 1) % len(weights) + 1
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at).alias("weight"))


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the total size shared by weight.

    No target is above ``max_repeats`` times its source's size; what such a source can't take is
    shared among the others by weight. In order of that limit per unit of weight, the full
    sources come first, so one running sum over the table of sources finds the common level.
    """
    limit = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(limit / F.col("weight"), F.col("source"))
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    open_level = F.first(F.when(F.col("level") <= limit / F.col("weight"), F.col("level")), True).over(everything)
    return (sizes.withColumn("level", level).withColumn("level", open_level)
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit))).drop("level"))


def _same_source(a: DataFrame, b: DataFrame, how: str = "inner") -> DataFrame:
    other = b.withColumnRenamed("source", "_source")
    return a.join(small_side(other), F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def hash_thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, below, left): documents of ``rows`` with ``place < below`` fit into the source's budget.

    ``rows`` is (source, size, place), ``budgets`` is (source, budget). Sizes are summed by source
    and hash bucket; the bucket in which the budget runs out is split into narrower buckets, and
    only its documents are read again. ``left`` is what remains of the budget.
    """
    found = budgets.select("source", F.lit(0).cast("bigint").alias("below"), F.col("budget").alias("left"))
    for level in range(LEVELS):
        width = 1 << LEVEL_BITS * (LEVELS - level - 1)
        inside = _same_source(rows, found).where(
            (F.col("place") >= F.col("below")) & (F.col("place") < F.col("below") + (width << LEVEL_BITS)))
        keys = ["source", "below", "left"]
        sums = inside.groupBy(*keys, F.expr(f"(place - below) div {width}").alias("bucket")).agg(F.sum("size").alias("size"))
        # An empty bucket before the first keeps sources without documents here.
        sums = sums.unionByName(found.select(*keys, F.lit(-1).cast("bigint").alias("bucket"), F.lit(0).cast("bigint").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        ends = sums.withColumn("upto", upto).groupBy(*keys).agg(
            F.max(F.when(F.col("upto") <= F.col("left"), F.col("upto"))).alias("used"),
            F.min(F.when(F.col("upto") > F.col("left"), F.col("bucket"))).alias("next"))
        found = written(ends.select(
            "source", (F.col("below") + F.coalesce("next", F.lit(1 << LEVEL_BITS)) * width).alias("below"),
            (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")), "mix-thresholds")
    return found


def _measured(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """``docs`` with source, size in words, and place: a hash of id and text."""
    return docs.withColumns({
        "_source_of": F.col(source_column),
        "_size": F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint"),
        "_place": F.shiftrightunsigned(F.xxhash64(id_column, text_column), 64 - LEVEL_BITS * LEVELS)})


def mix_plan(sized: DataFrame, weights: DataFrame | tuple[float, ...], max_repeats: int) -> DataFrame:
    """For every source of (source, size, place) its size, its target and which documents it gives how often."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, tuple):
        weights = cyclic_weights(sizes, weights)
    sizes = _same_source(sizes, weights, "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    targets = written(source_targets(sizes.where("weight > 0"), max_repeats).unionByName(
        sizes.where("weight <= 0").withColumn("target", F.lit(0.0))).withColumn(
        "times", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))), "mix-targets")
    budget = F.col("target") - F.col("times") * F.col("source_size")
    plan = targets.select("*", budget.alias("left"), F.lit(True).alias("open"), F.expr(NO_LIMITS).alias("limits"))
    while True:
        unfilled = plan.where(F.col("open") & (F.col("left") > F.col("target") * NEAR))
        if unfilled.isEmpty():
            break
        fitting = _untaken(sized, unfilled).where("size <= left").select("source", "size", "place")
        step = hash_thresholds(fitting, unfilled.select("source", F.col("left").alias("budget")))
        plan = _with_limits(plan, step.select("source", F.col("left").alias("new_left"), "below"), F.col("left"))
    # No document fits any more; the smallest one may still bring a source nearer to its target.
    short = plan.where(F.col("left") > F.col("target") * NEAR)
    if not short.isEmpty():
        one = _untaken(sized, short).groupBy("source", "left", "size", "place").count().groupBy("source", "left").agg(
            F.min(F.struct("size", "place", "count")).alias("one")).where("one.size * one.count < 2 * left")
        plan = _with_limits(plan, one.select("source", (F.col("left") - F.col("one.size") * F.col("one.count")).alias("new_left"),
                                             (F.col("one.place") + 1).alias("below"), F.col("one.size").alias("most")), F.col("most"))
    return plan


def _untaken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with words that the sources of ``plan`` have not taken once more yet, with the source's ``left``."""
    return _same_source(sized, plan.select("source", "left", "limits")).where((F.col("size") > 0) & ~_within_limits())


def _with_limits(plan: DataFrame, step: DataFrame, most: Column) -> DataFrame:
    """``plan`` with one more pair of limits for the sources of ``step``; one that took nothing is no longer open."""
    added = F.when(F.col("below").isNotNull(), F.array(F.struct(most.cast("double").alias("most"), "below")))
    return written(_same_source(plan, step, "left").select(
        "source", "source_size", "weight", "target", "times", F.coalesce("new_left", "left").alias("left"),
        F.coalesce(F.col("new_left") < F.col("left"), F.lit(False)).alias("open"),
        F.concat("limits", F.coalesce(added, F.expr(NO_LIMITS))).alias("limits")), "mix-plan")


def _within_limits() -> Column:
    return F.exists("limits", lambda one: (F.col("size") <= one["most"]) & (F.col("place") < one["below"]))


def _times_taken() -> Column:
    return F.col("times") + _within_limits().cast("int")


def mix_sources(docs: DataFrame, weights: DataFrame | tuple[float, ...], max_repeats: int = 3,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document so that every source comes near its target size.

    ``weights`` is a table (source, weight) or a tuple dealt to the sources in code-point order, null
    last. A size is the number of words in the whole text. All sources together keep the corpus's
    size. A document is taken as often as its source's target holds the source's size, and once
    more if its hash is below the source's threshold. What a large document at the threshold would
    have overrun is filled in the same way with those that still fit, until none does; one more is
    taken if that brings the source nearer. Nothing is sorted, and a rerun takes the same documents.

    Returns one row per row of ``docs``: the id, ``size``, ``source_size``, ``target`` and ``taken``
    (words, repeats counted; ``size`` times 0 to ``max_repeats``). Null or empty texts have size 0; a
    null source is a source; sources missing from a given table weigh nothing. Other columns are
    ignored.
    """
    sized = written(_measured(docs, id_column, text_column, source_column).select(
        F.col(id_column).alias("doc_id"), F.col("_source_of").alias("source"), F.col("_size").alias("size"),
        F.col("_place").alias("place")), "sizes")
    return _same_source(sized, mix_plan(sized, weights, max_repeats)).select(
        F.col("doc_id").alias(id_column), "size", "source_size", "target", (F.col("size") * _times_taken()).alias("taken"))


def repeat_to_mix(docs: DataFrame, weights: DataFrame | tuple[float, ...], max_repeats: int = 3,
                  id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as :func:`mix_sources` takes it, maybe never; all columns keep their values."""
    own = docs.select(F.struct(*docs.columns).alias("whole"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                      F.col(source_column).alias("source"))
    rows = _measured(own, "id", "text", "source").select("whole", "source", F.col("_size").alias("size"), F.col("_place").alias("place"))
    sized = written(rows.drop("whole"), "sizes")
    plan = mix_plan(sized, weights, max_repeats).select("source", F.struct("times", "limits").alias("plan"))
    taken = _same_source(rows, plan).select("whole", "size", "place", "plan.*")
    # A text without words fits into any budget, also into one that is used up.
    times = F.least(_times_taken(), F.lit(max_repeats)).cast("int")
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), times))).select("whole.*")
