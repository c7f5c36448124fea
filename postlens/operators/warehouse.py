"""Staging, dimensions and facts of the star schema.

The calendar dimension is generated and has a size fixed by its parameters,
so it is broadcast.  The channel dimension grows with the data and is joined
without a hint: adaptive execution broadcasts it when its measured size is
below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled
join (with skew splitting) otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.keys import surrogate_key

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

STG_COLUMNS = ("message_id", "channel_name", "message_date", "loaded_at", "message_text", "views",
               "forwards", "has_media", "image_path", "message_length", "has_image")
FACT_COLUMNS = ("message_id", "channel_key", "date_key", "message_timestamp", "message_text",
                "message_length", "views", "forwards", "has_media", "has_image", "image_path")
DETECTION_FACT_COLUMNS = ("message_id", "channel_key", "date_key", "detected_class",
                          "confidence_score", "image_category", "num_detections", "views",
                          "forwards", "image_path", "has_image")


def stg_messages(raw: DataFrame) -> DataFrame:
    """Valid raw messages with defaults, text length and the image flag.

    Rows without id, channel or date are dropped.  Null text becomes '', null
    views and forwards 0 (negative values stay), null has_media false.
    message_length counts code points; has_image is true when image_path holds
    more than U+0020 spaces, whatever has_media says.
    """
    text = F.coalesce(F.col("message_text"), F.lit(""))
    return (raw.filter(F.col("message_id").isNotNull() & F.col("channel_name").isNotNull()
                       & F.col("message_date").isNotNull())
               .select("message_id", "channel_name", "message_date", "loaded_at",
                       text.alias("message_text"),
                       F.coalesce(F.col("views"), F.lit(0)).alias("views"),
                       F.coalesce(F.col("forwards"), F.lit(0)).alias("forwards"),
                       F.coalesce(F.col("has_media"), F.lit(False)).alias("has_media"),
                       "image_path",
                       F.length(text).alias("message_length"),
                       F.coalesce(F.length(F.trim(F.col("image_path"))) > 0,
                                  F.lit(False)).alias("has_image")))


def message_keys(stg: DataFrame) -> DataFrame:
    """The hashed key of each staged message (id, then channel)."""
    return stg.select("message_id", "channel_name",
                      surrogate_key("message_id", "channel_name").alias("message_key"))


def dim_channels(stg: DataFrame) -> DataFrame:
    """One row per exact channel name with key, first and last post date and row count.

    Posts outside the calendar still count here although the fact drops them.
    """
    day = F.to_date("message_date")
    return (stg.groupBy("channel_name")
               .agg(F.min(day).alias("first_message_date"), F.max(day).alias("last_message_date"),
                    F.count(F.lit(1)).alias("total_messages"))
               .select(surrogate_key("channel_name").alias("channel_key"), "channel_name",
                       "first_message_date", "last_message_date", "total_messages"))


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START,
              end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive.

    week is the ISO-8601 week while year stays the calendar year; day_of_week
    runs from 1 (Monday) to 7 (Sunday).
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("full_date"))
    d = F.col("full_date")
    dow = F.weekday(d) + 1
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.weekofyear(d).alias("week"), F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"))


def date_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def fct_messages(stg: DataFrame, dates: DataFrame, keep_channel_name: bool = False) -> DataFrame:
    """Staged messages with channel and date keys, limited to the calendar's days.

    ``stg`` must be the staging the channel dimension was built from: every
    staged channel then has exactly one dimension row whose key is the hash of
    its name, so the key is computed in place instead of joined.  The calendar
    join is a broadcast of a table of fixed size.  With ``keep_channel_name``
    the name stays as an extra column for reports that group by it.
    """
    facts = stg.select(
        "message_id", "channel_name", surrogate_key("channel_name").alias("channel_key"),
        F.to_date("message_date").alias("full_date"),
        F.col("message_date").alias("message_timestamp"), "message_text", "message_length",
        "views", "forwards", "has_media", "has_image", "image_path")
    joined = facts.join(F.broadcast(dates.select("full_date", "date_key")), "full_date")
    cols = list(FACT_COLUMNS) + (["channel_name"] if keep_channel_name else [])
    return joined.select(*cols)


def with_channel_names(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Facts with their channel name, from the channel dimension when absent."""
    if "channel_name" in facts.columns:
        return facts
    return facts.join(channels.select("channel_key", "channel_name"), "channel_key")


def fct_image_detections(raw_detections: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw detections matched to a message fact row that has an image.

    The detection's channel must equal a channel name exactly; its key is the
    hash of that name, and a fact row with that key exists only for channels
    of the dimension, so the channel join is folded into the two-column join
    with the facts.  Detections carry folder names, so channels whose folder
    differs from their name find no match.
    """
    det = (raw_detections.filter(F.col("message_id").isNotNull() & F.col("channel_name").isNotNull())
           .select("message_id", surrogate_key("channel_name").alias("channel_key"),
                   "detected_class", "confidence_score", "image_category", "num_detections",
                   "image_path"))
    with_image = facts.filter(F.col("has_image")).select(
        "message_id", "channel_key", "date_key", "views", "forwards", "has_image")
    return det.join(with_image, ["message_id", "channel_key"]).select(*DETECTION_FACT_COLUMNS)
