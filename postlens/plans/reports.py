"""Report jobs over the message warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import reports as rp
from postlens.plans.defaults import AS_OF, DEFAULT_CHANNEL
from postlens.plans.published import opened


def top_terms(spark: SparkSession, base_dir: str, limit: int = 10,
              min_mentions: int = 1) -> DataFrame:
    """The 'top products' report: most mentioned terms with views, forwards and channels."""
    return rp.top_terms(opened(spark, base_dir).facts_named, limit, min_mentions)


def term_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many distinct qualifying terms the top-terms report draws from."""
    return rp.term_count(opened(spark, base_dir).facts_named)


def channel_lookup(spark: SparkSession, base_dir: str, name: str = DEFAULT_CHANNEL) -> DataFrame:
    """Channel name to key, exact match."""
    return rp.channel_lookup(opened(spark, base_dir).channels, name)


def _activity(report, spark, base_dir, channel, as_of, days_back):
    w = opened(spark, base_dir)
    key = rp.require_channel_key(w.channels, channel)
    # the name is part of the upsert's key, so this filter runs before the upsert's shuffle
    own = w.facts_named.filter(F.col("channel_name") == F.lit(channel)).drop("channel_name")
    return report(own, key, as_of, days_back)


def channel_activity_daily(spark: SparkSession, base_dir: str, channel: str = DEFAULT_CHANNEL,
                           as_of: dt.date = AS_OF, days_back: int = 30) -> DataFrame:
    """Daily activity of one channel over the last ``days_back`` days."""
    return _activity(rp.channel_activity_daily, spark, base_dir, channel, as_of, days_back)


def channel_activity_weekly(spark: SparkSession, base_dir: str, channel: str = DEFAULT_CHANNEL,
                            as_of: dt.date = AS_OF, days_back: int = 30) -> DataFrame:
    """Weekly activity of one channel, weeks labelled by their Monday."""
    return _activity(rp.channel_activity_weekly, spark, base_dir, channel, as_of, days_back)


def channel_activity_total(spark: SparkSession, base_dir: str, channel: str = DEFAULT_CHANNEL,
                           as_of: dt.date = AS_OF, days_back: int = 30) -> DataFrame:
    """Distinct posts of one channel in the activity range."""
    return _activity(rp.channel_activity_total, spark, base_dir, channel, as_of, days_back)


def search_messages(spark: SparkSession, base_dir: str, query: str = "vitamin", limit: int = 20,
                    channel: str | None = None) -> DataFrame:
    """Keyword search, newest first."""
    w = opened(spark, base_dir)
    if channel:
        rp.require_channel_key(w.channels, channel)
    return rp.search_messages(w.facts_named, query, limit, channel)


def search_count(spark: SparkSession, base_dir: str, query: str = "vitamin",
                 channel: str | None = None) -> DataFrame:
    """Number of posts matching a keyword search."""
    w = opened(spark, base_dir)
    if channel:
        rp.require_channel_key(w.channels, channel)
    return rp.search_count(w.facts_named, query, channel)
