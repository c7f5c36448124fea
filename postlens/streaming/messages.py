"""Keeping the raw message table and per-day counts current from the export stream.

Both jobs keep the newest fetch of every post in the state store.  Each micro-batch stores the posts it
touched with their newest fetch so far, so the last stored row of a post is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.dedup import latest_by_key
from postlens.operators.messages import MESSAGE_KEY, normalize_posts
from postlens.session import new_output_dir
from postlens.streaming.common import BATCH_BYTES, POSTS_SCHEMA, batch_sink, parquet_stream, read_batches, run_to_end

UPSERT_COLUMNS = ("message_id", "channel_name", "message_date", "message_text", "views", "forwards",
                  "has_media", "image_path")
_CHANGES_SCHEMA = ("message_id bigint, channel_name string, message_date timestamp, message_text string, "
                   "views int, forwards int, has_media boolean, image_path string, batch int")


def _newest_fetches(posts: DataFrame, *payload: str) -> DataFrame:
    """Per post the newest fetch as ``b``: t fetched_at, v views, w forwards, x text, d date and the ``payload``.

    Ties go to the greater views, forwards, text and date, nulls smallest.
    """
    version: list[Column] = [F.col("fetched_at").alias("t"), F.col("views").alias("v"), F.col("forwards").alias("w"),
                             F.col("post_text").alias("x"), F.col("post_date").alias("d")]
    return normalize_posts(posts).groupBy(*MESSAGE_KEY).agg(F.max(F.struct(*version, *payload)).alias("b"))


def stream_message_upsert(posts_stream: DataFrame, output_root: str, checkpoint: str) -> None:
    """Upsert a stream of exported posts: the newest fetch of each post wins.

    A streaming aggregate keeps the newest fetch per key in the state store; each
    micro-batch emits only the keys it touched ('update' mode), and a copy with an
    older fetch or an exact repeat changes nothing.
    """
    changes = _newest_fetches(posts_stream, "has_media", "image_path").select(
        *MESSAGE_KEY, F.col("b.d").alias("message_date"), F.coalesce("b.x", F.lit("")).alias("message_text"),
        F.col("b.v").alias("views"), F.col("b.w").alias("forwards"), "b.has_media", "b.image_path")
    run_to_end(changes.writeStream.outputMode("update").foreachBatch(batch_sink(output_root)), checkpoint)


def upserted_table(spark: SparkSession, output_root: str) -> DataFrame:
    """The current raw rows: per key, what the last batch that touched it emitted."""
    changes = read_batches(spark, output_root, _CHANGES_SCHEMA)
    return latest_by_key(changes, MESSAGE_KEY, [F.col("batch")],
                         payload=list(UPSERT_COLUMNS[2:])).select(*UPSERT_COLUMNS)


def stream_message_upsert_job(spark: SparkSession, posts_path: str) -> DataFrame:
    """Run the export stream from ``posts_path`` into a fresh table and return the table."""
    root = new_output_dir(spark, "stream_raw_messages")
    stream_message_upsert(parquet_stream(spark, posts_path, POSTS_SCHEMA, bytes_per_trigger=BATCH_BYTES),
                          f"{root}/changes", f"{root}/checkpoint")
    return upserted_table(spark, f"{root}/changes")


# ------------------------------------------------------------- daily counts

_POST_DAYS_SCHEMA = "message_id bigint, channel_name string, day date, views int, batch int"


def stream_channel_daily_counts(posts_stream: DataFrame, output_root: str, checkpoint: str) -> None:
    """Maintain the day and the views of every post, from which the counts per channel and day follow.

    State per post holds its newest fetch; a newer copy, however late, moves the
    post from its old day to its new one, so the counts stay correct without
    ever dropping late rows.
    """
    days = _newest_fetches(posts_stream).select(*MESSAGE_KEY, F.to_date("b.d").alias("day"), F.col("b.v").alias("views"))
    run_to_end(days.writeStream.outputMode("update").foreachBatch(batch_sink(output_root)), checkpoint)


def daily_counts_table(spark: SparkSession, output_root: str) -> DataFrame:
    """Current posts and views per channel and day, each post counted on its last known day only."""
    posts = latest_by_key(read_batches(spark, output_root, _POST_DAYS_SCHEMA), MESSAGE_KEY, [F.col("batch")],
                          payload=["day", "views"])
    return (posts.filter(F.col("day").isNotNull()).groupBy("channel_name", "day")
                 .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.coalesce("views", F.lit(0))).alias("views")))


def stream_channel_daily_counts_job(spark: SparkSession, posts_path: str) -> DataFrame:
    """Run the export stream from ``posts_path`` into fresh counts and return them."""
    root = new_output_dir(spark, "stream_daily_counts")
    stream_channel_daily_counts(parquet_stream(spark, posts_path, POSTS_SCHEMA, bytes_per_trigger=BATCH_BYTES),
                                f"{root}/days", f"{root}/checkpoint")
    return daily_counts_table(spark, f"{root}/days")
