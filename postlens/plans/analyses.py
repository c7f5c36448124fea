"""Analysis jobs over the message fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators import analyses as an
from postlens.operators import approx as ap
from postlens.operators import influence as inf
from postlens.operators import patterns as pt
from postlens.operators import reports as rp
from postlens.operators import summaries as sm
from postlens.operators import trends
from postlens.functions.text import marked_terms
from postlens.plans.defaults import AS_OF
from postlens.plans.published import opened
from postlens.plans.warehouse import MessageWarehouse
from postlens.session import new_output_dir, ship_library_code


def channel_month_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and views per channel and calendar month, years pooled."""
    w = opened(spark, base_dir)
    return an.channel_month_views(w.facts_named, w.dates)


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per channel, year and month in calendar order."""
    w = opened(spark, base_dir)
    return an.monthly_volume(w.facts_named, w.dates)


def channel_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views, forwards and mean views per channel, most viewed first."""
    return an.channel_engagement(opened(spark, base_dir).facts_named)


def channel_media_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts with and without images per channel."""
    return an.channel_media_mix(opened(spark, base_dir).facts_named)


def daily_volume(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Posts per day from thirty days before ``as_of`` onward."""
    w = opened(spark, base_dir)
    return an.daily_volume(w.facts, w.dates, as_of)


def volume_spike_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel-days far above the channel's recent daily volume."""
    w = opened(spark, base_dir)
    return an.volume_spike_days(w.facts_named, w.dates)


def copied_post_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of channels that repost each other's text."""
    return pt.copied_post_groups(MessageWarehouse(spark, base_dir).stg)


def repost_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels that copy or are copied, with their influence: a copy by an influential channel counts for more."""
    return inf.repost_influence(inf.copied_texts(MessageWarehouse(spark, base_dir).stg))


def daily_sketches(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Posts and estimated distinct terms of the last 28 days, for each channel and for all, from stored daily summaries.

    Summaries that ``root`` already holds are brought up to date; only days that changed are summarized again.
    """
    w = opened(spark, base_dir)
    posts = w.facts_named.join(F.broadcast(w.dates.select("date_key", "full_date")), "date_key")
    root = root or new_output_dir(spark, "summaries")
    sm.refresh_summaries(posts.select("channel_name", "full_date", "message_id", "message_text"), root)
    return sm.trailing_variety(sm.stored_summaries(spark, root))


def channel_term_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each channel's posts that mention each of the top terms."""
    facts = opened(spark, base_dir).facts_named
    return pt.channel_term_share(facts, [r.term for r in rp.top_terms(facts).select("term").collect()])


def frequent_term_pairs(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Terms that posts often mention together."""
    return pt.frequent_term_pairs(opened(spark, base_dir).facts_named, min_share)


def edited_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts whose text or date changed between fetches."""
    return an.edited_posts(MessageWarehouse(spark, base_dir).table("channel_posts"))


def approx_term_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct qualifying terms."""
    return ap.approx_term_count(opened(spark, base_dir).facts_named)


def approx_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximately most mentioned terms."""
    return ap.approx_top_terms(opened(spark, base_dir).facts_named)


def approx_channel_view_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate view percentiles per channel."""
    return ap.approx_channel_view_quantiles(opened(spark, base_dir).facts_named)


def top_terms_by_channel_month(spark: SparkSession, base_dir: str, per_group: int = 5) -> DataFrame:
    """Leading terms of each channel month, ranked as in the top-terms report.

    A fact row is a post of its own, so its mentions are told apart within the row and no table of
    posts and terms is built.  The rank filter is a constant, so Spark limits each group
    map-side before the final window.
    """
    w = opened(spark, base_dir)
    facts = w.facts_named.join(F.broadcast(w.dates.select("date_key", "year", "month")), "date_key")
    occ = facts.filter(F.length(F.trim("message_text")) > 0).select(
        "channel_name", "year", "month", "views", F.explode(marked_terms(F.col("message_text"))).alias("t"))
    per_term = (occ.groupBy("channel_name", "year", "month", F.col("t.term").alias("term"))
                .agg(F.count_if("t.first").alias("mention_count"), F.sum("views").alias("total_views")))
    order = Window.partitionBy("channel_name", "year", "month").orderBy(
        F.col("mention_count").desc(), F.col("total_views").desc(), F.col("term").asc())
    return (per_term.withColumn("rank", F.row_number().over(order).cast("int"))
                    .filter(F.col("rank") <= per_group)
                    .select("channel_name", "year", "month", "rank", "term", "mention_count", "total_views"))


def weekly_engagement_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each channel's views from week to week."""
    w = opened(spark, base_dir)
    return trends.weekly_engagement_trend(w.facts_named, w.dates)


def posting_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of posts that follow each other closely in one channel."""
    return trends.posting_bursts(opened(spark, base_dir).facts_named)


def volume_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a channel's posting volume changed to a lasting new level."""
    ship_library_code()
    w = opened(spark, base_dir)
    return trends.volume_level_shifts(w.facts_named, w.dates)
