"""Analyses over the marts: volumes, engagement, visual profiles and patterns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.reports import _ranked


def _with_calendar(facts: DataFrame, dates: DataFrame) -> DataFrame:
    return facts.join(F.broadcast(dates.select("date_key", "full_date", "year", "month")), "date_key")


def channel_month_views(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows and views per channel and month number, all years pooled."""
    return (_with_calendar(facts, dates).groupBy("channel_name", "month")
            .agg(F.count(F.lit(1)).alias("message_count"), F.sum("views").cast("bigint").alias("total_views")))


def monthly_volume(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows per year, month and channel in calendar order.

    Rows are numbered within each month in parallel, and each month adds the
    rows of the months before it; the per-month offsets come from a table with
    one row per calendar month, which the calendar bounds.
    """
    counts = (_with_calendar(facts, dates).groupBy("year", "month", "channel_name")
              .agg(F.count(F.lit(1)).alias("message_count")))
    within = F.row_number().over(Window.partitionBy("year", "month").orderBy("channel_name"))
    months = counts.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = months.select("year", "month", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    ranked = counts.withColumn("within", within).join(F.broadcast(offsets), ["year", "month"])
    return (ranked.select((F.col("before") + F.col("within")).cast("int").alias("rank"), "year", "month",
                          "channel_name", "message_count").orderBy("rank"))


def channel_engagement(facts: DataFrame) -> DataFrame:
    """Total views, forwards and mean views per channel, most viewed first."""
    per = (facts.groupBy("channel_name")
           .agg(F.sum("views").cast("bigint").alias("total_views"),
                F.sum("forwards").cast("bigint").alias("total_forwards"),
                F.avg("views").cast("double").alias("avg_views_per_message")))
    return (_ranked(per, [F.col("total_views").desc(), F.col("channel_name")])
            .select("rank", "channel_name", "total_views", "total_forwards", "avg_views_per_message")
            .orderBy("rank"))


def channel_media_mix(facts: DataFrame) -> DataFrame:
    """Posts with and without images and in total, per channel."""
    return (facts.groupBy("channel_name")
            .agg(F.count_if(F.col("has_image")).alias("messages_with_images"),
                 F.count_if(~F.col("has_image")).alias("messages_without_images"),
                 F.count(F.lit(1)).alias("total_messages")))


def daily_volume(facts: DataFrame, dates: DataFrame, as_of: dt.date, days_back: int = 30) -> DataFrame:
    """Fact rows per day from ``as_of - days_back`` onward, with no upper bound."""
    start = as_of - dt.timedelta(days=days_back)
    start_key = start.year * 10000 + start.month * 100 + start.day
    return (_with_calendar(facts.filter(F.col("date_key") >= start_key), dates)
            .groupBy("full_date").agg(F.count(F.lit(1)).alias("message_count")).orderBy("full_date"))


def channel_visual_profile(det: DataFrame) -> DataFrame:
    """Images analysed, mean detections and category counts per channel."""
    per = (det.groupBy("channel_name")
           .agg(F.count_distinct("message_id").alias("images_analyzed"),
                F.avg("num_detections").cast("double").alias("avg_detections_per_image"),
                F.count_if(F.col("image_category") == "promotional").alias("promotional_count"),
                F.count_if(F.col("image_category") == "product_display").alias("product_display_count"),
                F.count_if(F.col("image_category") == "lifestyle").alias("lifestyle_count")))
    return (_ranked(per, [F.col("images_analyzed").desc(), F.col("channel_name")])
            .select("rank", "channel_name", "images_analyzed", "avg_detections_per_image",
                    "promotional_count", "product_display_count", "lifestyle_count").orderBy("rank"))


def category_performance(det: DataFrame) -> DataFrame:
    """Rows and mean views, forwards and confidence per category, null included."""
    per = (det.groupBy("image_category")
           .agg(F.count(F.lit(1)).alias("image_count"), F.avg("views").cast("double").alias("avg_views"),
                F.avg("forwards").cast("double").alias("avg_forwards"),
                F.avg(F.col("confidence_score").cast("double")).alias("avg_confidence")))
    return (_ranked(per, [F.col("avg_views").desc_nulls_last(), F.col("image_category").asc_nulls_last()])
            .select("rank", "image_category", "image_count", "avg_views", "avg_forwards", "avg_confidence")
            .orderBy("rank"))


def confident_detections(det: DataFrame, min_conf: float = 0.7, limit: int = 20) -> DataFrame:
    """Most frequent (channel, class) pairs among detections scored at least ``min_conf``."""
    per = (det.filter(F.col("confidence_score") >= F.lit(min_conf).cast("decimal(5,4)"))
           .groupBy("channel_name", "detected_class")
           .agg(F.count(F.lit(1)).alias("detection_count"),
                F.avg(F.col("confidence_score").cast("double")).alias("avg_confidence"),
                F.avg("views").cast("double").alias("avg_views")))
    order = [F.col("detection_count").desc(), F.col("channel_name").asc(),
             F.col("detected_class").asc_nulls_last()]
    return (_ranked(per, order, limit)
            .select("rank", "channel_name", "detected_class", "detection_count", "avg_confidence",
                    "avg_views").orderBy("rank"))


def layer_row_counts(raw: DataFrame, facts: DataFrame, det: DataFrame) -> DataFrame:
    """Row counts of the raw table and both facts."""
    def count(df, name):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
    return count(raw, "raw_messages").unionByName(count(facts, "fct_messages")).unionByName(
        count(det, "fct_image_detections"))


def channel_visual_engagement(det: DataFrame) -> DataFrame:
    """Per channel and non-null image category: images and mean views and forwards."""
    return (det.filter(F.col("image_category").isNotNull()).groupBy("channel_name", "image_category")
            .agg(F.count_distinct("message_id").alias("images"),
                 F.avg("views").cast("double").alias("avg_views"),
                 F.avg("forwards").cast("double").alias("avg_forwards")))


def edited_posts(posts: DataFrame) -> DataFrame:
    """Posts whose text or date differs between fetches (null counts as a value)."""
    per = (posts.groupBy("id", "channel_name")
           .agg(F.count(F.lit(1)).alias("fetches"),
                (F.count_distinct("text") + F.max(F.col("text").isNull().cast("int"))).alias("text_versions"),
                (F.count_distinct("date") + F.max(F.col("date").isNull().cast("int"))).alias("date_versions")))
    return per.filter((F.col("text_versions") > 1) | (F.col("date_versions") > 1))


def volume_spike_days(facts: DataFrame, dates: DataFrame, window_days: int = 28,
                      sigmas: float = 3.0, min_posts: int = 5) -> DataFrame:
    """Channel-days far above the channel's mean of the previous ``window_days`` days.

    Days without posts count as 0.  They need no rows: sums over the range
    window skip them and the mean and population deviation divide by the
    fixed window length.  Windows run over per-day counts, one row per
    channel-day, never over posts.
    """
    daily = (_with_calendar(facts, dates).groupBy("channel_name", "full_date")
             .agg(F.count(F.lit(1)).alias("message_count"))
             .withColumn("day_number", F.datediff("full_date", F.lit("1970-01-01"))))
    by_channel = Window.partitionBy("channel_name")
    back = by_channel.orderBy("day_number").rangeBetween(-window_days, -1)
    n = float(window_days)
    stats = (daily.withColumn("first_day", F.min("day_number").over(by_channel))
             .withColumn("s1", F.coalesce(F.sum("message_count").over(back), F.lit(0)))
             .withColumn("s2", F.coalesce(F.sum(F.col("message_count") * F.col("message_count")).over(back),
                                          F.lit(0)))
             .withColumn("baseline_mean", F.col("s1") / n)
             .withColumn("baseline_std", F.sqrt(F.greatest(
                 F.col("s2") / n - F.col("baseline_mean") * F.col("baseline_mean"), F.lit(0.0)))))
    return (stats.filter((F.col("day_number") - F.col("first_day") >= window_days)
                         & (F.col("message_count") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
                         & (F.col("message_count") >= min_posts))
            .select("channel_name", "full_date", "message_count", "baseline_mean", "baseline_std"))
