"""Influence of channels: whose posts others copy, where a copy by an influential channel counts for more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.patterns import MIN_SHARED_TEXT
from postlens.sources.store import write_table

DAMPING = 0.85
STEPS_PER_ROUND = 10


def copied_texts(stg: DataFrame, min_length: int = MIN_SHARED_TEXT) -> DataFrame:
    """How many texts each channel copied from each other one, as ``(copier, source, texts)``.

    The source of a text is the channel that posted it first, of several the smallest name.  Every other channel
    with that text copied it once, however often it posted it.  Outer spaces don't count, nor do texts of fewer than
    ``min_length`` code points.  Texts are compared by their SHA-256, and repeated posts of a channel are merged before
    they are moved, so a text that fills a third of all posts gives one row per channel.
    """
    text = F.trim(F.col("message_text"))
    posted = (stg.filter(F.length(text) >= min_length).select(F.sha2(text, 256).alias("t"), "channel_name", "message_date")
              .groupBy("t", "channel_name").agg(F.min("message_date").alias("since")))
    sources = (posted.groupBy("t").agg(F.min(F.struct("since", "channel_name")).alias("first"))
               .select("t", F.col("first.channel_name").alias("source")))
    return (posted.join(sources, "t").filter(F.col("channel_name") != F.col("source"))
            .groupBy(F.col("channel_name").alias("copier"), "source").agg(F.count(F.lit(1)).alias("texts")))


def repost_influence(copies: DataFrame, damping: float = DAMPING, tolerance: float = 1e-9) -> DataFrame:
    """Influence of every channel that copied or was copied; all influences add up to 1.

    Each channel passes ``damping`` of its influence on to the channels it copied from, in proportion to the texts;
    the rest, and all influence of channels that copied nothing, is spread evenly.  An even share for everybody only
    scales the result, so each step starts every channel at 1 and adds what its copiers pass on, and the scores are scaled to
    1 at the end.  A round of steps is one Spark job, whose scores are stored in the shared folder.  Rounds
    end when no later step can change any score by more than ``tolerance`` of itself.  ``copies`` is as ``copied_texts`` gives it.
    """
    copies = write_table(copies, "copied_texts")
    given = copies.groupBy(F.col("copier").alias("channel_name")).agg(F.sum("texts").alias("texts_copied"))
    taken = copies.groupBy(F.col("source").alias("channel_name")).agg(F.sum("texts").alias("copies_by_others"))
    none = F.lit(0).cast("bigint")
    channels = write_table(given.join(taken, "channel_name", "full_outer")
                           .select("channel_name", *[F.coalesce(c, none).alias(c) for c in ("texts_copied", "copies_by_others")]),
                           "copying_channels")
    shares = write_table(copies.join(given, F.col("copier") == F.col("channel_name"))
                         .select("copier", "source", (F.lit(damping) * F.col("texts") / F.col("texts_copied")).alias("share")),
                         "copied_shares")
    start = channels.select("channel_name", F.lit(1.0).alias("score"))
    scores, total = start, float(channels.count())
    left = damping ** STEPS_PER_ROUND
    while True:
        after = scores
        for _ in range(STEPS_PER_ROUND):
            passed = (shares.join(after, F.col("copier") == F.col("channel_name"))
                      .select(F.col("source").alias("channel_name"), (F.col("share") * F.col("score")).alias("score")))
            after = start.unionByName(passed).groupBy("channel_name").agg(F.sum("score").alias("score"))
        scores, before = write_table(after, "influence"), total
        total = scores.agg(F.sum("score")).first()[0] or 0.0
        # scores only grow and are 1 at least; a round leaves at most ``left`` of what is missing
        if (total - before) * left / (1 - left) <= tolerance:
            break
    return channels.join(scores, "channel_name").withColumn("influence", F.col("score") / F.lit(total)).drop("score")
