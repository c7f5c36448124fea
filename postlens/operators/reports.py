"""The reports: top terms, channel activity, keyword search and visual content.

Every report takes fact DataFrames and returns a lazy DataFrame.  Parameters
are validated up front and raise ``ValueError``; an unknown channel raises
``LookupError`` (the one report step that runs a tiny action on the driver).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.search import matches_query
from postlens.functions.text import has_text, qualifying_terms
from postlens.operators.warehouse import date_key_of

SEARCH_TEXT_LENGTH = 500


def _check_range(name: str, value: int, low: int, high: int | None = None) -> None:
    if value is None or value < low or (high is not None and value > high):
        bound = f"{low}-{high}" if high is not None else f"at least {low}"
        raise ValueError(f"{name} must be {bound}, got {value!r}")


def _ranked(df: DataFrame, order: list, limit: int | None = None) -> DataFrame:
    """Sort, keep the first ``limit`` rows and number them from 1.

    The limit runs as a top-k (TakeOrderedAndProject); the numbering window
    then sees at most ``limit`` rows.  Without a limit one task numbers all rows, so
    it is for results with a row per channel or category.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- top terms

def term_occurrences(facts: DataFrame) -> DataFrame:
    """One row per qualifying term occurrence: term, message_id, channel_name, views, forwards."""
    return (facts.filter(has_text(F.col("message_text")))
                 .select("message_id", "channel_name", "views", "forwards",
                         F.explode(qualifying_terms(F.col("message_text"))).alias("term")))


def posts_by_message(facts: DataFrame, *fields: str) -> DataFrame:
    """The ``fields`` of all posts with text that share a message id, as ``posts``: at most one post per channel.

    Posts are brought together whole.  Their terms, each beside its message id, would be many times as much to move and to
    hold in memory, and hardly any of them could be combined before the shuffle.
    """
    return (facts.filter(has_text(F.col("message_text"))).repartition("message_id")
            .groupBy("message_id").agg(F.collect_list(F.struct(*fields)).alias("posts")))


def _terms_once() -> Column:
    """The distinct qualifying terms of the posts of a message id; a space separates terms, so it joins texts without making new ones."""
    return F.array_distinct(qualifying_terms(F.array_join("posts.message_text", " ")))


def term_mention_counts(facts: DataFrame) -> DataFrame:
    """In how many message ids each qualifying term occurs: term, mention_count."""
    return (posts_by_message(facts, "message_text").select(F.explode(_terms_once()).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("mention_count")))


def term_totals(facts: DataFrame) -> DataFrame:
    """Per term: mention_count, total_views, total_forwards and its channels.

    A message id gives a row for each occurrence of a term, with its post's numbers and channel, and one for each distinct term
    to count.  The aggregate combines them map-side; a term's channel set is bounded by the number of channels.
    """
    numbers = ("views", "forwards", "channel_name")
    occurrences = F.flatten(F.transform("posts", lambda p: F.transform(
        qualifying_terms(p["message_text"]),
        lambda t: F.struct(t.alias("term"), F.lit(0).alias("mentions"), *[p[c].alias(c) for c in numbers]))))
    once = F.transform(_terms_once(), lambda t: F.struct(
        t.alias("term"), F.lit(1).alias("mentions"), *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in numbers]))
    return (posts_by_message(facts, "message_text", *numbers).select(F.inline(F.concat(occurrences, once)))
            .groupBy("term")
            .agg(F.sum("mentions").alias("mention_count"), F.sum("views").alias("total_views"),
                 F.sum("forwards").alias("total_forwards"), F.collect_set("channel_name").alias("channels")))


def top_terms(facts: DataFrame, limit: int = 10, min_mentions: int = 1) -> DataFrame:
    """The most mentioned terms with their views, forwards and channels.

    mention_count counts distinct message ids (the id alone); total_views and
    total_forwards add a post's numbers once per occurrence of the term.
    Order: mention_count desc, total_views desc, term asc; ranks 1 to limit.
    """
    _check_range("limit", limit, 1, 100)
    _check_range("min_mentions", min_mentions, 1)
    per_term = term_totals(facts).filter(F.col("mention_count") >= min_mentions)
    order = [F.col("mention_count").desc(), F.col("total_views").desc(), F.col("term").asc()]
    return (_ranked(per_term, order, limit)
            .select("rank", "term", "mention_count", F.col("total_views").cast("bigint").alias("total_views"),
                    F.col("total_forwards").cast("bigint").alias("total_forwards"),
                    F.sort_array("channels").alias("channels"))
            .orderBy("rank"))


def term_count(facts: DataFrame) -> DataFrame:
    """Number of distinct qualifying terms over all facts with text."""
    return term_occurrences(facts).agg(F.count_distinct("term").alias("total_found"))


# ------------------------------------------------------------ channel reports

def channel_lookup(channels: DataFrame, name: str) -> DataFrame:
    """Dimension rows whose name equals ``name`` exactly (case and spaces count)."""
    return channels.filter(F.col("channel_name") == F.lit(name)).select("channel_key", "channel_name")


def require_channel_key(channels: DataFrame, name: str) -> str:
    """The key of channel ``name``; ``LookupError`` when there is none."""
    row = channel_lookup(channels, name).select("channel_key").first()
    if row is None:
        raise LookupError(f"channel not found: {name!r}")
    return row["channel_key"]


def _activity_facts(facts: DataFrame, channel_key: str, as_of: dt.date, days_back: int) -> DataFrame:
    _check_range("days_back", days_back, 1, 365)
    start = as_of - dt.timedelta(days=days_back)
    return facts.filter((F.col("channel_key") == channel_key)
                        & F.col("date_key").between(date_key_of(start), date_key_of(as_of)))


def _activity(df: DataFrame, period) -> DataFrame:
    return (df.groupBy(period.alias("period"))
              .agg(F.count_distinct("message_id").alias("message_count"),
                   F.sum("views").cast("bigint").alias("total_views"),
                   F.sum("forwards").cast("bigint").alias("total_forwards"),
                   F.avg("views").cast("double").alias("avg_views_per_message"))
              .orderBy("period"))


def _fact_day():
    return F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")


def channel_activity_daily(facts: DataFrame, channel_key: str, as_of: dt.date,
                           days_back: int = 30) -> DataFrame:
    """Per day with posts in [as_of - days_back, as_of]: count, sums and mean views."""
    scoped = _activity_facts(facts, channel_key, as_of, days_back)
    return _activity(scoped, F.date_format(_fact_day(), "yyyy-MM-dd"))


def channel_activity_weekly(facts: DataFrame, channel_key: str, as_of: dt.date,
                            days_back: int = 30) -> DataFrame:
    """As the daily report, by week labelled with its Monday (may precede the range)."""
    scoped = _activity_facts(facts, channel_key, as_of, days_back)
    return _activity(scoped, F.date_format(F.date_trunc("week", _fact_day()), "yyyy-MM-dd"))


def channel_activity_total(facts: DataFrame, channel_key: str, as_of: dt.date,
                           days_back: int = 30) -> DataFrame:
    """Distinct posts of the channel in the range; 0 when none."""
    scoped = _activity_facts(facts, channel_key, as_of, days_back)
    return scoped.agg(F.count_distinct("message_id").alias("total_messages"))


# ----------------------------------------------------------------- search

def _search_scope(facts: DataFrame, query: str, channel: str | None) -> DataFrame:
    if query is None or query == "":
        raise ValueError("query must not be empty")
    scoped = facts.filter(matches_query(F.col("message_text"), F.lit(query)))
    if channel:
        scoped = scoped.filter(F.col("channel_name") == F.lit(channel))
    return scoped


def search_messages(facts: DataFrame, query: str, limit: int = 20,
                    channel: str | None = None) -> DataFrame:
    """Newest matching posts first with their first 500 code points of text.

    ``facts`` carry channel_name.  An empty or null channel searches all channels;
    callers resolve a named channel first so that an unknown one fails.
    """
    _check_range("limit", limit, 1, 100)
    order = [F.col("message_timestamp").desc(), F.col("channel_name").asc(), F.col("message_id").asc()]
    scoped = _search_scope(facts, query, channel).select(
        "message_id", "channel_name", "message_timestamp",
        F.substring("message_text", 1, SEARCH_TEXT_LENGTH).alias("message_text"),
        "views", "forwards", "has_image")
    return (_ranked(scoped, order, limit)
            .select("rank", "message_id", "channel_name", "message_timestamp", "message_text",
                    "views", "forwards", "has_image")
            .orderBy("rank"))


def search_count(facts: DataFrame, query: str, channel: str | None = None) -> DataFrame:
    """Number of matching fact rows, without a limit."""
    return _search_scope(facts, query, channel).agg(F.count(F.lit(1)).alias("total_count"))


# ----------------------------------------------------------- visual content

def visual_totals(det: DataFrame) -> DataFrame:
    """Distinct images (id alone), summed detections and mean detections per image."""
    return det.agg(F.count_distinct("message_id").alias("total_images"),
                   F.coalesce(F.sum("num_detections"), F.lit(0)).cast("bigint").alias("total_detections"),
                   F.coalesce(F.avg("num_detections"), F.lit(0.0)).cast("double")
                   .alias("avg_detections_per_image"))


def visual_category_counts(det: DataFrame) -> DataFrame:
    """Distinct message ids per non-null image category."""
    return (det.filter(F.col("image_category").isNotNull())
               .groupBy("image_category").agg(F.count_distinct("message_id").alias("count")))


def top_detected_classes(det: DataFrame, limit: int = 10) -> DataFrame:
    """The most frequent non-null top classes ('none' included) by rows."""
    counts = (det.filter(F.col("detected_class").isNotNull())
                 .groupBy(F.col("detected_class").alias("class")).agg(F.count(F.lit(1)).alias("count")))
    order = [F.col("count").desc(), F.col("class").asc()]
    return _ranked(counts, order, limit).select("rank", "class", "count").orderBy("rank")


def engagement_by_category(det: DataFrame) -> DataFrame:
    """Mean views and forwards per non-null image category; 0.0 without values."""
    return (det.filter(F.col("image_category").isNotNull())
               .groupBy("image_category")
               .agg(F.coalesce(F.avg("views"), F.lit(0.0)).cast("double").alias("avg_views"),
                    F.coalesce(F.avg("forwards"), F.lit(0.0)).cast("double").alias("avg_forwards")))


def visual_report(det: DataFrame) -> DataFrame:
    """The four visual parts as one nested row.

    The parts are tagged and unioned, then folded by one global aggregate, so
    no cross join is needed; each part is already aggregated and small.
    """
    totals = visual_totals(det).select(
        F.lit("totals").alias("part"), F.struct("*").alias("totals"),
        F.lit(None).cast("struct<key:string,count:bigint>").alias("category"),
        F.lit(None).cast("struct<rank:int,class:string,count:bigint>").alias("klass"),
        F.lit(None).cast("struct<key:string,value:struct<avg_views:double,avg_forwards:double>>")
        .alias("engagement"))
    empty_totals = F.lit(None).cast(totals.schema["totals"].dataType)
    cats = visual_category_counts(det).select(
        F.lit("category").alias("part"), empty_totals.alias("totals"),
        F.struct(F.col("image_category").alias("key"), F.col("count")).alias("category"),
        F.lit(None).cast("struct<rank:int,class:string,count:bigint>").alias("klass"),
        F.lit(None).cast("struct<key:string,value:struct<avg_views:double,avg_forwards:double>>")
        .alias("engagement"))
    classes = top_detected_classes(det).select(
        F.lit("class").alias("part"), empty_totals.alias("totals"),
        F.lit(None).cast("struct<key:string,count:bigint>").alias("category"),
        F.struct("rank", "class", "count").alias("klass"),
        F.lit(None).cast("struct<key:string,value:struct<avg_views:double,avg_forwards:double>>")
        .alias("engagement"))
    engagement = engagement_by_category(det).select(
        F.lit("engagement").alias("part"), empty_totals.alias("totals"),
        F.lit(None).cast("struct<key:string,count:bigint>").alias("category"),
        F.lit(None).cast("struct<rank:int,class:string,count:bigint>").alias("klass"),
        F.struct(F.col("image_category").alias("key"),
                 F.struct("avg_views", "avg_forwards").alias("value")).alias("engagement"))
    parts = totals.unionByName(cats).unionByName(classes).unionByName(engagement)
    folded = parts.agg(
        F.max("totals").alias("totals"),
        F.collect_list("category").alias("categories"),
        F.array_sort(F.collect_list("klass")).alias("classes"),
        F.collect_list("engagement").alias("engagement"))
    return folded.select(
        F.col("totals.total_images").alias("total_images"),
        F.col("totals.total_detections").alias("total_detections"),
        F.col("totals.avg_detections_per_image").alias("avg_detections_per_image"),
        F.map_from_entries("categories").alias("image_categories"),
        F.transform("classes", lambda c: F.struct(c["class"].alias("class"), c["count"].alias("count")))
        .alias("top_detected_classes"),
        F.map_from_entries("engagement").alias("engagement_by_category"))
