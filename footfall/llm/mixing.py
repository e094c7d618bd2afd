"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions.

Each source gets a share of the mix by its weight, but no more than ``max_epochs`` times its size.
What a capped source cannot take goes to the others by weight, until none is above its cap. A
source's documents are then repeated whole ``floor(target / size)`` times. The rest is made up by
taking documents once more in a seeded random order until the words still wanted are reached.

The order is a 64-bit hash of seed, id and text. Word sums per (source, slice of the hash range)
show in which slice a source's cut falls, and only that slice is ordered, so no task ever holds a
whole source. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("bigint"), F.lit(0).cast("bigint"))


def _draw(seed: int) -> Column:
    """Place of a document in its source's random order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _weighted(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give sources the weights in turn, in code point order with null last.

    Ranks come from ranges: each range numbers its own sources and adds what lies before it.
    """
    ordered = staged(
        sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("range", F.spark_partition_id()), "mix-order"
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())
    place = F.col("before") + F.row_number().over(inside) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return ordered.join(starts, "range").withColumn("weight", F.get(values, (place % len(weights)).cast("int"))).drop("range", "before")


def fill_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight) by capped water-filling.

    ``share`` times all sizes is dealt by weight. Each pass caps the sources whose part is too
    large and deals the rest anew; only two sums per pass reach the driver. If the caps together
    hold less than the share, every source ends at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size").alias("size")).first()["size"] or 0
    level, capped_before = None, -1
    while True:
        capped = F.lit(False) if level is None else F.col("weight") * level >= cap
        sums = sources.agg(
            F.sum(F.when(capped, cap)).alias("full"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
            F.count(F.when(capped, 1)).alias("n"),
        ).first()
        if not sums["open"] or sums["n"] == capped_before:
            break
        capped_before = sums["n"]
        level = max(0.0, (total * share - (sums["full"] or 0.0)) / sums["open"])
    return sources.withColumn("target", cap if level is None else F.least(cap, F.col("weight") * F.lit(float(level))))


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """One row per source: source, source_size, target, whole repetitions, and the cut of the last one.

    ``sized`` has source, size and draw per document. A document is taken once more when its draw
    is at most ``cut`` (null: never). The cut leaves the source within half a document of its target.
    """
    part = F.shiftrightunsigned("draw", 64 - SLICES.bit_length() + 1)
    # Spark orders longs with their sign; flipping it makes slices and draws run the same way.
    part = F.pmod(part + SLICES // 2, F.lit(SLICES)).cast("int")
    sums = staged(sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")), "mix-slices")
    sources = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = staged(fill_targets(staged(_weighted(sources, weights), "mix-sources"), share, max_epochs), "mix-targets")
    size = F.col("source_size")
    targets = targets.withColumn("whole", F.when(size > 0, F.floor(F.col("target") / size)).otherwise(F.lit(0)).cast("int"))
    targets = targets.withColumn("wanted", F.col("target") - F.col("whole") * size)

    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = targets.select(F.col("source").alias("of"), "wanted")
    same = F.col("source").eqNullSafe(F.col("of"))
    edge = (
        sums.withColumn("upto", F.sum("words").over(upto))
        .join(wanted, same)
        .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("words") < F.col("wanted")))
        .select("of", F.col("part").alias("edge"), (F.col("wanted") - F.col("upto") + F.col("words")).alias("missing"))
    )
    inside = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        sized.withColumn("part", part)
        .join(edge, same & (F.col("part") == F.col("edge")))
        .withColumn("reached", F.sum("size").over(inside))
        .groupBy(F.col("source").alias("of"))
        .agg(
            F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("missing"), F.col("draw"))).alias("last"),
            F.min("draw").alias("first"),
        )
        # Nothing of the slice fits: the cut lies just before it.
        .select("of", F.coalesce(F.col("last"), F.col("first") - 1).alias("cut"))
    )
    return targets.join(cuts, same, "left").select("source", "source_size", "target", "whole", "cut")


def _copies() -> Column:
    return F.col("whole") + F.coalesce((F.col("draw") <= F.col("cut")).cast("int"), F.lit(0))


def mix_report(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """What the mix takes of every row of ``documents`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (the source's), copies, and taken
    (size times copies). Null texts have size 0; null is a source of its own and ranks last. Equal
    rows draw the same place and are taken alike. The same rows and seed give the same mix.
    """
    sized = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")), "mix-sizes")
    plan = staged(plan_mix(sized, weights, share, max_epochs), "mix-plan").withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies"), (F.col("size") * _copies()).alias("taken")
    )


def mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mixed corpus: rows of ``documents`` with all their columns, each as often as the mix takes it."""
    sized = staged(documents.select("source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")), "mix-sizes")
    plan = staged(plan_mix(sized, weights, share, max_epochs), "mix-plan").select(F.col("source").alias("of"), "whole", "cut")
    rows = documents.select(F.struct("*").alias("row"), "source", _draw(seed).alias("draw"))
    counted = rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
    return counted.select("row", F.explode(F.array_repeat(F.lit(1), _copies()))).select("row.*")
