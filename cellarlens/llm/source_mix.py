"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Each source gets a number of words to contribute. A source whose target is more
than its own size is repeated: every document gets the same number of certain
whole copies. What is then missing is drawn at random: each document has a
chance of inclusion, gets the rank (random odds / inclusion odds), and documents
are taken in the order of their ranks until the source has its words. This is a
fixed-size sample with unequal probabilities, and needs no second draw.

A source can hold a large part of the corpus, so its documents are never sorted
in one task. Ranks fall into slices; the sizes of the slices tell which of them
are taken whole, and only the one where the target is reached is put in order.
Long documents can still leave a small source far from its target, so at the end
one document of each source may enter or leave to close the gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of ranks within a source; one of them is ordered in a single task.
SLICES = 8192


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources ``weights`` in turn, in code point order with null last, by a distributed sort."""
    placed = stored(sources.sort(F.col("source").asc_nulls_last())
                    .withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    offsets = (placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(
                   Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", part).join(offsets, "_part")
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (place % len(weights) + 1).cast("int")))
            .drop("_at", "_part", "_n", "_before"))


def source_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target``: the words each source gives, together as many as all sources have.

    Shares follow ``weight``; none exceeds ``max_copies`` times ``source_size``, and what is above goes to the others.
    """
    cap = F.col("source_size") * max_copies
    level, full = 0.0, -1
    while True:  # each pass fills at least one more source up to its cap, or ends
        above = cap <= F.lit(level) * F.col("weight")
        t = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(above, cap)).alias("capped"),
                        F.sum(F.when(~above, F.col("weight"))).alias("weight"),
                        F.count(F.when(above, 1)).alias("full")).first()
        if t["full"] == full or not t["weight"]:
            return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))
        full, level = t["full"], ((t["total"] or 0) - (t["capped"] or 0)) / t["weight"]


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), *, max_copies: int = 3,
                seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns a row for each row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``copies`` and ``taken`` (words, repeats counted). A null source is a source of its own; null and empty texts have size 0.
    The draw depends on ``doc_id``, ``size`` and ``seed`` alone, so reruns agree. Rows that are equal in both are
    interchangeable. Other columns of ``docs`` aren't read. An empty table gives no rows.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(stored(cycled_weights(sources, weights)), max_copies))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.select(
        F.col("source").alias("_source"), "source_size", "target", F.floor(share).alias("whole"),
        (F.col("target") - F.floor(share) * F.col("source_size")).alias("left"))

    # A document longer than what its source still lacks has a smaller chance, in proportion.
    chance = F.col("left") / F.col("source_size") * F.least(F.lit(1.0), F.col("left") / F.col("size"))
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = draw / (1 - draw) / (chance / (1 - chance))
    ranked = (sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("rank", F.when((F.col("left") > 0) & (F.col("size") > 0), odds / (1 + odds)).otherwise(1.0))
              .withColumn("slice", F.floor(F.col("rank") * SLICES)))
    ranked = stored(ranked)

    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (ranked.groupBy("source", "slice", "left").agg(F.sum("size").alias("_size"))
              .withColumn("_end", F.sum("_size").over(upto)))
    cuts = stored(slices.filter("_end > left").groupBy(F.col("source").alias("_source"))
                  .agg(F.min_by(F.struct("slice", (F.col("_end") - F.col("_size")).alias("before")), "slice").alias("cut")))
    placed = ranked.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    at_cut = F.coalesce(F.col("slice") == F.col("cut.slice"), F.lit(False))
    ahead = placed.filter(~at_cut).withColumn("extra", F.coalesce(F.col("slice") < F.col("cut.slice"), F.lit(True)))
    order = (Window.partitionBy("source").orderBy("rank", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The document that reaches the target is taken if that brings the source nearer to it.
    middle = F.col("cut.before") + F.sum("size").over(order) - F.col("size") / 2
    reached = placed.filter(at_cut).withColumn("extra", middle <= F.col("left"))
    extra = F.col("extra") & (F.col("left") > 0)
    drawn = (ahead.unionByName(reached)
             .withColumn("copies", F.least(F.col("whole") + extra.cast("int"), F.lit(max_copies)).cast("int"))
             .select("doc_id", "source", "size", "source_size", "target", "copies",
                     F.when(extra, -1).when(F.col("copies") < max_copies, 1).otherwise(0).alias("step")))
    return _corrected(stored(drawn)).select("doc_id", "source", "size", "source_size", "target", "copies",
                                            (F.col("copies") * F.col("size")).alias("taken"))


def _corrected(drawn: DataFrame) -> DataFrame:
    """Let one document of each source enter or leave, if that brings the source nearer to its target."""
    gaps = drawn.groupBy(F.col("source").alias("_source")).agg(
        (F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    missed = F.abs(F.col("gap") - F.col("step") * F.col("size"))
    best = (drawn.join(gaps, same).filter((F.col("step") != 0) & (missed < F.abs("gap")))
            .groupBy("_source").agg(F.min_by(F.struct("doc_id", "size"), F.struct(missed, "doc_id")).alias("best")))
    moved = (F.col("best.doc_id") == F.col("doc_id")) & (F.col("best.size") == F.col("size"))
    return (drawn.join(stored(best), same, "left")
            .withColumn("copies", F.col("copies") + F.when(moved, F.col("step")).otherwise(0)))
