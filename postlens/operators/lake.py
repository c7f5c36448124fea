"""Scrape-side operations on the message lake: picking, writing, merging, counting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.slugs import channel_folder
from postlens.operators.dedup import latest_by_key
from postlens.operators.messages import (MESSAGE_KEY, image_target_path, latest_fetch_order,
                                         parse_lake_records, post_has_image)
from postlens.sources.lake import file_day_and_folder

DEFAULT_POST_LIMIT = 1000
#: What decides between stored copies of a record: the file it came from and its place there.
FILE_ORDER = ("written_at", "file_path", "position")
LAKE_FIELDS = ("message_id", "channel_name", "message_date", "message_text", "views", "forwards",
               "has_media", "image_path", "_raw")


def channel_slugs(*name_sources: DataFrame) -> DataFrame:
    """Folder of every distinct channel name found in the given DataFrames."""
    names = None
    for df in name_sources:
        part = df.select("channel_name")
        names = part if names is None else names.unionByName(part)
    return (names.filter(F.col("channel_name").isNotNull()).distinct()
                 .select("channel_name", channel_folder(F.col("channel_name")).alias("folder")))


def slug_collisions(slugs: DataFrame) -> DataFrame:
    """Folders that two or more distinct channel names map to."""
    return (slugs.groupBy("folder")
                 .agg(F.sort_array(F.collect_set("channel_name")).alias("channel_names"))
                 .withColumn("name_count", F.size("channel_names").cast("int"))
                 .filter(F.col("name_count") >= 2))


def latest_per_channel(posts: DataFrame, channel_list: DataFrame) -> DataFrame:
    """Newest posts (by id) of each active listed channel, up to its post limit.

    The limit is filtered twice: first against the largest limit of all
    channels, a constant, then against each channel's own limit.  With constants up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark cuts every group map-side before the
    shuffle, so a channel with most of the posts is never moved whole.
    """
    active = (channel_list.filter(F.col("is_active"))
              .select("channel_name",
                      F.coalesce(F.col("post_limit"), F.lit(DEFAULT_POST_LIMIT)).alias("cap")))
    largest = active.agg(F.max("cap")).first()[0]
    if largest is None or largest < 1:
        return posts.sparkSession.createDataFrame([], "channel_name string, message_id bigint, rank int")
    keys = (posts.select(F.col("id").alias("message_id"), "channel_name").distinct()
                 .join(active.select("channel_name"), "channel_name", "left_semi"))
    rank = F.row_number().over(Window.partitionBy("channel_name").orderBy(F.col("message_id").desc()))
    ranked = keys.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= F.lit(largest))
    return (ranked.join(active, "channel_name").filter(F.col("rank") <= F.col("cap"))
                  .select("channel_name", "message_id", "rank"))


def latest_records(normalized: DataFrame) -> DataFrame:
    """One lake record per post key: the latest fetch (ties: views, forwards, text, date)."""
    return latest_by_key(normalized, MESSAGE_KEY, latest_fetch_order(),
                         payload=[c for c in normalized.columns if c not in MESSAGE_KEY])


def place_records(records: DataFrame, run_date: dt.date) -> DataFrame:
    """Day and folder of each lake record; undated records go to the run date."""
    day = F.coalesce(F.date_format(F.col("post_date"), "yyyy-MM-dd"), F.lit(run_date.isoformat()))
    return records.withColumn("day", day).withColumn("folder", channel_folder(F.col("channel_name")))


def positions(placed: DataFrame) -> Column:
    """0-based rank of a record within its day and folder by message_id, then channel."""
    w = Window.partitionBy("day", "folder").orderBy("message_id", "channel_name")
    return (F.row_number().over(w) - 1).cast("int")


def existing_lake_records(parsed: DataFrame) -> DataFrame:
    """Good stored lake records placed by their file's day and folder, as ``line`` text.

    Within a day and folder one record per message_id survives: the one from the
    latest written file, then the greatest path, then the last position.
    """
    day, folder = file_day_and_folder(F.col("file_path"))
    good = parsed.filter(F.col("reason").isNull()).withColumn("day", day).withColumn("folder", folder)
    return latest_by_key(good, ["day", "folder", "message_id"],
                         [F.col(c) for c in FILE_ORDER],
                         payload=["channel_name", "raw_data", *FILE_ORDER]).withColumnRenamed("raw_data", "line")


def lake_merge(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch record plus the stored records of its day and folder the batch does not replace.

    Keys are (day, folder, message_id); a post whose date moved stays in its old
    partition too.  Returns day, folder, message_id, channel_name, line, from_batch.
    Both inputs carry their record as JSON text in ``line``, which the result keeps, as it does the file that
    stored records came from, if given.
    """
    origin = [c for c in FILE_ORDER if c in existing.columns]
    new = batch.select("day", "folder", "message_id", "channel_name", "line",
                       F.lit(True).alias("from_batch"))
    kept = (existing.join(new.select("day", "folder", "message_id"),
                          ["day", "folder", "message_id"], "left_anti")
                    .select("day", "folder", "message_id", "channel_name", "line",
                            F.lit(False).alias("from_batch"), *origin))
    return new.unionByName(kept, allowMissingColumns=True)


def touched_partitions(merged: DataFrame, batch: DataFrame) -> DataFrame:
    """Merged records of the day and folder partitions the batch writes to."""
    return merged.join(batch.select("day", "folder").distinct(), ["day", "folder"], "left_semi")


def lake_after_merge(stored: DataFrame, merged: DataFrame, parsed: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Typed records of a lake as it stands after a merge, with ``from_batch``.

    ``stored`` are the lines stored in the partitions that the merge wrote, ``merged`` tells for each
    of their records where it came from, and ``parsed`` are the typed records of the files before the merge, which
    still hold for all other partitions.  Scraped records count as written at ``run_time``.
    """
    from postlens.functions.times import utc_timestamp
    key = ["day", "folder", "message_id", "channel_name"]
    origin = merged.select(*[F.col(c).alias(f"_{c}") for c in key], "from_batch", *FILE_ORDER)
    same = [F.col(c) == F.col(f"_{c}") for c in key]
    lines = (stored.join(origin, same, "left")
             .withColumn("file_path", F.coalesce("file_path", F.concat("day", F.lit("/"), "folder")))
             .withColumn("written_at", F.coalesce("written_at", utc_timestamp(run_time)))
             .select("written_at", "file_path", F.coalesce("position", F.lit(0)).alias("position"),
                     F.try_parse_json("line").alias("element"), F.col("line").alias("record"), "from_batch"))
    rewritten = parse_lake_records(lines, keep=("from_batch",))
    day, folder = file_day_and_folder(F.col("file_path"))
    touched = merged.select(F.col("day").alias("_day"), F.col("folder").alias("_folder")).distinct()
    others = parsed.join(touched, day.eqNullSafe(F.col("_day")) & (folder == F.col("_folder")), "left_anti")
    return rewritten.unionByName(others.withColumn("from_batch", F.lit(False)))


def posts_with_images(posts: DataFrame) -> DataFrame:
    """Distinct posts with an image: some row is a photo or an image document."""
    return (posts.groupBy(F.col("id").alias("message_id"), "channel_name")
                 .agg(F.max(post_has_image(F.col("media_kind"), F.col("mime_type"))).alias("has_image"))
                 .filter(F.col("has_image")).drop("has_image"))


def _stored_candidates(image_files: DataFrame) -> DataFrame:
    """Target paths a stored file satisfies: its normalized path, or the part of
    it from a 'data/raw/images/' that starts a segment (first and last such place)."""
    p = F.regexp_replace(F.col("path"), r"\\", "/")
    first = F.regexp_extract(p, r"\A(?:|.*?/)(data/raw/images/.*)\z", 1)
    last = F.regexp_extract(p, r"\A(?:|.*/)(data/raw/images/.*)\z", 1)
    return (image_files.select(F.explode(F.array_distinct(F.array(p, first, last))).alias("target_path"))
                       .filter(F.col("target_path") != "").distinct())


def media_manifest(posts: DataFrame, image_files: DataFrame) -> DataFrame:
    """Images the scraper must hold, with target path and whether one is stored."""
    targets = posts_with_images(posts).withColumn(
        "target_path", image_target_path(channel_folder(F.col("channel_name")), F.col("message_id")))
    stored = _stored_candidates(image_files).withColumn("stored", F.lit(True))
    return (targets.join(stored, "target_path", "left")
                   .select("message_id", "channel_name", "target_path",
                           F.coalesce(F.col("stored"), F.lit(False)).alias("stored")))


def ingest_stats(posts: DataFrame, existing_keys: DataFrame, since: dt.datetime) -> DataFrame:
    """Per batch channel and in total: posts handled, new to the lake, with images."""
    from postlens.functions.times import utc_timestamp
    batch = (posts.filter(F.col("fetched_at") >= utc_timestamp(since))
                  .select(F.col("id").alias("message_id"), "channel_name").distinct())
    known = existing_keys.select("message_id", "channel_name").distinct().withColumn("known", F.lit(True))
    images = posts_with_images(posts).withColumn("image", F.lit(True))
    flagged = (batch.join(known, list(MESSAGE_KEY), "left").join(images, list(MESSAGE_KEY), "left"))
    per_channel = (flagged.groupBy("channel_name")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.count_if(F.col("known").isNull()).alias("new_messages"),
                        F.count_if(F.col("image").isNotNull()).alias("images")))
    total = per_channel.agg(F.lit(None).cast("string").alias("channel_name"),
                            F.sum("messages").alias("messages"), F.sum("new_messages").alias("new_messages"),
                            F.sum("images").alias("images"))
    return per_channel.unionByName(total)


def file_load_stats(lake_status: DataFrame) -> DataFrame:
    """Files read and skipped, records loaded and rejected, straight from the files: one pass that stores no text.

    A bad file or an empty array gives one row without a position.
    """
    records = lake_status.select("file_path", "written_at", F.col("elements").isNull().alias("bad"),
                                 F.posexplode_outer("elements").alias("position", "element")).withColumn("record", F.lit(None).cast("string"))
    parsed = parse_lake_records(records, keep=("bad",))
    held = F.col("position").isNotNull()
    return parsed.agg(F.count_if(F.coalesce(F.col("position"), F.lit(0)) == 0).alias("files_processed"), F.count_if("bad").alias("bad_files"),
                      F.count_if(held & F.col("reason").isNull()).alias("messages_loaded"),
                      F.count_if(held & F.col("reason").isNotNull()).alias("rejected"))


def load_stats(lake_status: DataFrame, parsed: DataFrame) -> DataFrame:
    """Files read, files skipped as bad, records loaded and records rejected."""
    files = lake_status.agg(F.count(F.lit(1)).alias("files_processed"),
                            F.count_if(F.col("elements").isNull()).alias("bad_files"))
    records = parsed.agg(F.count_if(F.col("reason").isNull()).alias("messages_loaded"),
                         F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    both = files.select(F.struct("*").alias("f")).unionByName(
        records.select(F.struct("*").alias("r")), allowMissingColumns=True)
    folded = both.agg(F.max("f").alias("f"), F.max("r").alias("r"))
    return folded.select(
        F.coalesce(F.col("f.files_processed"), F.lit(0)).alias("files_processed"),
        F.coalesce(F.col("f.bad_files"), F.lit(0)).alias("bad_files"),
        F.coalesce(F.col("r.messages_loaded"), F.lit(0)).alias("messages_loaded"),
        F.coalesce(F.col("r.rejected"), F.lit(0)).alias("rejected"))
