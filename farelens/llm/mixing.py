"""Mixing sources to target weights by a low-discrepancy schedule.

The schedule has slots of equally many words, about a thousand. Slot ``i`` goes to the source
whose share of the cumulative targets holds the ``i``-th van der Corput point, so every stretch
of the schedule has nearly the same mix. Each source's shuffled documents, laid end to end, are
cut into blocks of one slot's words; the source's ``k``-th slot takes its ``k``-th block. A
document belongs where its first word falls, and the mix is written in slot order. The last
block ends at the source's target, so small sources share slots and none is left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.llm import common

SLOT_WORDS = 1_000
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_PASSES = 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words to take from each source: ``source, source_size, source_id, target, before``.

    Sources in code point order (null last) have the weights in turn. No target exceeds
    ``MAX_PASSES`` times the source; the excess goes to the others by weight. That is the
    level ``L`` at which the sum of min(cap, L * weight) meets the total: of the levels that
    follow from capping the first k sources in order of cap / weight, the largest.
    ``before`` sums the targets of earlier sources. The window runs over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    by_cap = Window.orderBy("_ratio", "source_id")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    later = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (sizes.withColumn("source_id", F.row_number().over(order) - 1)
            .withColumn("_weight", F.get(table, F.col("source_id") % len(weights)))
            .withColumn("_cap", F.col("source_size") * float(MAX_PASSES))
            .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
            .withColumn("_want", F.sum("source_size").over(whole) * share)
            .withColumn("_level", (F.col("_want") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
                        / F.sum("_weight").over(later))
            .withColumn("target", F.least("_cap", F.max("_level").over(whole) * F.col("_weight")))
            .withColumn("before", F.coalesce(F.sum("target").over(
                Window.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .select("source", "source_size", "source_id", "target", "before"))


def slot_of_block(first: Column, last: Column, block: Column, bits: int) -> Column:
    """The slot that takes a source's ``block``-th block of words.

    The van der Corput points of a full power of two are its equally spaced fractions in
    bit-reversed order. The source owns the fractions from ``first`` to ``last``; its blocks go to
    them in slot order. The wanted fraction is found from its lowest bit up, by counting how many
    of the source's fractions end in the bits so far.
    """
    def step(state: Column, bit: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(2).cast("long"), bit)
        ending = state["ending"]
        count = F.floor((last - ending) / size) - F.floor((first - 1 - ending) / size)
        later = state["left"] >= count
        return F.struct(F.when(later, state["left"] - count).otherwise(state["left"]).alias("left"),
                        F.when(later, ending + (size / 2).cast("long")).otherwise(ending).alias("ending"),
                        (state["slot"] * 2 + later.cast("long")).alias("slot"))

    zero = F.lit(0).cast("long")
    start = F.struct(block.cast("long").alias("left"), zero.alias("ending"), zero.alias("slot"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(bits - 1)), start, step, lambda state: state["slot"])


def mix(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Copies of documents in the mix, with the slot at which each one begins.

    Returns ``doc_id, place, size, source_size, target, copy, ahead, words, slot`` and the columns
    ``carried``: ``MAX_PASSES`` rows per input row, ``ahead`` counting the source's words before
    the copy and ``words`` those of the copy up to the source's target; ``slot`` is null where the
    mix leaves the copy out. ``place`` tells repeated rows apart. Null texts have no words, null
    sources form one source, an empty table gives no rows.
    """
    known = docs.select(F.col("doc_id").alias("doc_id"), F.col("source").alias("_source"), *carried,
                        F.regexp_count(common.text_or_empty(), F.lit(common.WORD)).cast("long").alias("size"),
                        common.hash31("doc_id", "text").alias("_order"), F.monotonically_increasing_id().alias("place"))
    sums = common.staged(known.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows")), "mix-sources")
    targets = common.staged(source_targets(sums.drop("_rows")), "mix-targets")
    count = sums.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    words = max(targets.agg(F.sum("target")).first()[0] or 0.0, 1.0)
    bits = max(1, math.ceil(math.log2(words / SLOT_WORDS))) if words > SLOT_WORDS else 1
    block, final = words / (1 << bits), F.lit((1 << bits) - 1).cast("long")
    lined = common.running_sum(known.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source", "source"),
                               "source_id", "_order", ["doc_id", "place"], F.col("size"), "_start", count)
    first = F.least(F.floor(F.col("before") / block), final)
    last = F.least(first + F.greatest(F.ceil(F.col("target") / block), F.lit(1)) - 1, final)
    copies = (lined.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
              .withColumn("ahead", F.col("_start") + F.col("copy") * F.col("source_size"))
              .withColumn("words", F.greatest(F.least(F.col("size"), F.ceil("target") - F.col("ahead")), F.lit(0)).cast("long")))
    slot = slot_of_block(first, last, F.least(F.floor(F.col("ahead") / block), last - first), bits)
    return (copies.withColumn("slot", F.when(F.col("words") > 0, slot))
            .select("doc_id", "place", *carried, "size", "source_size", "target", "copy", "ahead", "words", "slot"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted, and the first slot that takes it."""
    copies = mix(common.read_table(spark, tables_dir, "documents"))
    return (copies.groupBy("doc_id", "place", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")).drop("place"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents the mix takes, whole and in slot order, with the columns of ``docs``.

    Any stretch of the result has nearly the target mix. A document taken twice comes twice; the
    one at which a source meets its target is taken if that brings the source nearer to it.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)], "doc_id", "source", "text")
    nearer = (F.col("words") > 0) & (2 * F.col("ahead") + F.col("size") <= 2 * F.col("target"))
    return (mix(rows, tuple(names)).filter(nearer).orderBy("slot", "ahead", "place")
            .select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)]))
