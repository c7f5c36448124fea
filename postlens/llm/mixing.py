"""Mixing sources to target weights, in DataFrame operations alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
_BINS = 4096
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, given ``(source, source_size)`` with one row per source.

    Sources in code point order (null last) take the ``weights`` in turn.  Together they get
    ``share`` times all words, in proportion to their weights, but none more than
    ``max_repeats`` times its own size; what a capped source leaves goes to the others by weight.
    With sources in ascending order of cap per unit of weight, the capped ones come first, so
    running sums find the common level of the others in one pass, without iterating.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_cap_per_weight", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    return (sizes
            .withColumn("_weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("_cap_per_weight", F.col("_cap") / F.col("_weight"))
            .withColumn("_left", F.sum("source_size").over(everyone) * F.lit(float(min(share, max_repeats)))
                        - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
            .withColumn("_weights_left", F.sum("_weight").over(everyone)
                        - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.col("_weights_left"))
            # the level of the first source that stays below its cap holds for all after it
            .withColumn("_common", F.min(F.when(F.col("_level") < F.col("_cap_per_weight"),
                                                F.struct("_cap_per_weight", F.col("source").isNull(), "source", "_level")))
                        .over(everyone).getField("_level"))
            .select("source", "source_size",
                    F.least("_cap", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_cap"))).alias("target")))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64("text"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                max_repeats: float = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """How often each document enters a mix whose sources meet target sizes in words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  A source is taken
    ``rate = target / size`` times: each document ``floor(rate)`` times, and once more if its
    seeded hash falls below the fraction of the rate.  Document sizes vary, so the words drawn by a
    plain threshold would miss the target of a small source.  The threshold is therefore the
    point, in hash order, where the drawn words come nearest to the target; it tends to the fraction as
    sources grow.  It is found from the words in 4096 bins of hash values and from the documents of
    the one bin where it lies, so no source is ever gathered or sorted in one task.

    Returns one row per input row: ``doc_id``, ``size`` (words; null text 0), ``source_size``,
    ``target``, ``copies`` and ``taken`` (``size * copies``).  A null source is a source of its own.
    Rows that repeat a ``doc_id`` draw alike if their text is the same.  Same input, same mix.
    """
    return _mixed(docs, weights, share, max_repeats, seed).select("doc_id", "size", "source_size", "target", "copies",
                                                                  (F.col("size") * F.col("copies")).alias("taken"))


def _mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS,
           seed: int = 17) -> DataFrame:
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("_draw"))
    rows = rows.withColumn("_bin", F.shiftrightunsigned("_draw", 64 - 12).cast("int"))
    bins = rows.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("_words").alias("source_size")),
                             weights, share, max_repeats)
    targets = (targets.withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
                      .withColumn("_extra", F.col("target") - F.col("_whole") * F.col("source_size")))
    so_far = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    edges = (bins.withColumn("_before", F.coalesce(F.sum("_words").over(so_far), F.lit(0)))
             .join(targets.select(F.col("source").alias("_s"), "source_size", "target", "_whole", "_extra"),
                   F.col("source").eqNullSafe(F.col("_s")))
             .drop("_s", "_words"))
    placed = (rows.withColumnsRenamed({"source": "_s", "_bin": "_b"})
              .join(edges, F.col("_s").eqNullSafe(F.col("source")) & (F.col("_b") == F.col("_bin"))))
    in_bin = (Window.partitionBy("source", "_bin").orderBy("_draw", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.col("_before") + F.coalesce(F.sum("size").over(in_bin), F.lit(0))
    # a document is drawn if more of it lies before the target than beyond
    return placed.withColumn("copies", (F.col("_whole") + F.when(reached + F.col("size") / 2 <= F.col("_extra"), 1).otherwise(0)).cast("long"))


def mixed_documents(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: every column of ``docs``, each document as often as the mix takes it.

    Copies find their texts by id, text and source, so different texts may share an id or have none.  Rows that agree in all three are taken
    alike.  Null and empty texts hold no words: they are taken as often as the whole part of their source's rate says.
    """
    copies = (_mixed(docs, seed=seed, **options).groupBy(F.col("_draw").alias("_row"), F.col("source").alias("_source"))
              .agg(F.max("copies").alias("_copies")).filter("_copies > 0"))
    return (docs.select(F.struct("*").alias("doc"), _draw(seed).alias("_own"))
            .join(copies, (F.col("_own") == F.col("_row")) & F.col("doc.source").eqNullSafe(F.col("_source")))
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*"))
