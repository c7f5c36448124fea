"""Small daily summaries per channel, from which the variety of terms over any period is estimated.

A summary holds the number of posts and a sketch of their distinct terms.  Sketches of several days or channels merge into
the sketch of all their terms together, so a term used twice counts once and no post is read again.  Summaries are
stored in versions (see ``sources.versions``).  Each holds only the channel days that changed; the newest one of a channel day counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions.text import qualifying_terms
from postlens.sources.store import write_table
from postlens.sources.versions import publish_version, versions

DAY = ["channel_name", "full_date"]
SKETCH_BITS = 12  # 4096 registers of a byte: a standard error below 2%


def day_contents(posts: DataFrame) -> DataFrame:
    """Per channel and day, the number of posts and a checksum of their ids and texts, whatever their order."""
    post = F.xxhash64("message_id", "message_text").cast("decimal(38,0)")
    return posts.groupBy(*DAY).agg(F.count(F.lit(1)).alias("message_count"), F.sum(post).alias("content"))


def summarize_days(posts: DataFrame) -> DataFrame:
    """``day_contents`` with a sketch of the distinct terms; a day without terms has an empty sketch."""
    terms = posts.select(*DAY, F.explode_outer(F.array_distinct(qualifying_terms(F.col("message_text")))).alias("term"))
    sketches = terms.groupBy(*DAY).agg(F.hll_sketch_agg("term", SKETCH_BITS).alias("terms"))
    return day_contents(posts).join(sketches, DAY)


def stored_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The summaries under ``root``, one per channel and day with posts."""
    rows = spark.read.parquet(*[f"{root}/version={number}/days" for number in versions(spark, root)])
    newest = rows.groupBy(*DAY).agg(F.max_by(F.struct("message_count", "content", "terms"), "version").alias("s"))
    return newest.select(*DAY, "s.*").filter("message_count > 0")


def refresh_summaries(posts: DataFrame, root: str) -> int:
    """Bring the summaries under ``root`` up to date with ``posts``; the number of channel days written.

    ``posts`` has ``channel_name``, ``full_date``, ``message_id`` and ``message_text``.  Terms are taken only from posts of
    new and changed days.  A day that lost all its posts is stored with a count of 0.  Without a change nothing is written.
    """
    spark = posts.sparkSession
    summaries = None
    if versions(spark, root):
        stored = stored_summaries(spark, root).select(*DAY, F.col("content").alias("known"))
        changed = write_table(day_contents(posts).join(stored, DAY, "full_outer").filter(~F.col("content").eqNullSafe(F.col("known"))),
                              "changed_days")
        if changed.isEmpty():
            return 0
        gone = changed.filter("content IS NULL").select(*DAY, F.lit(0).cast("bigint").alias("message_count"))
        posts = posts.join(changed.filter("content IS NOT NULL"), DAY, "left_semi")
        summaries = summarize_days(posts).unionByName(gone, allowMissingColumns=True)
    else:
        summaries = summarize_days(posts)

    def write(folder: str) -> None:
        number = int(folder.rsplit("=", 1)[1])
        summaries.withColumn("version", F.lit(number)).write.parquet(f"{folder}/days")
    number = publish_version(spark, root, write)
    return spark.read.parquet(f"{root}/version={number}/days").count()


def period_variety(summaries: DataFrame, first: dt.date, last: dt.date, channels: Sequence[str] | None = None) -> DataFrame:
    """Posts and estimated distinct terms of some channels, by default all, from ``first`` to ``last``; one row."""
    chosen = summaries.filter(F.col("full_date").between(first, last))
    if channels is not None:
        chosen = chosen.filter(F.col("channel_name").isin(*channels))
    return chosen.agg(F.coalesce(F.sum("message_count"), F.lit(0)).alias("message_count"),
                      F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("terms")), F.lit(0)).cast("double").alias("est_terms"))


def trailing_variety(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each channel and day with posts, posts and estimated distinct terms of the ``days`` days that end there.

    Rows with a null ``channel_name`` cover all channels together.  Windows run over one row per day.
    """
    together = summaries.groupBy("full_date").agg(F.sum("message_count").alias("message_count"), F.hll_union_agg("terms").alias("terms"))
    rows = (summaries.select(*DAY, "message_count", "terms")
            .unionByName(together.withColumn("channel_name", F.lit(None).cast("string"))))
    period = Window.partitionBy("channel_name").orderBy(F.unix_date("full_date")).rangeBetween(1 - days, 0)
    return rows.select(*DAY, F.sum("message_count").over(period).alias("message_count"),
                       F.hll_sketch_estimate(F.hll_union_agg("terms").over(period)).cast("double").alias("est_terms"))
