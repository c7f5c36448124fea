"""Lake and export ingestion jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import lake as lk
from postlens.operators import messages as msg
from postlens.plans.defaults import AS_OF, SCRAPE_BATCH_SINCE
from postlens.plans.warehouse import MessageWarehouse
from postlens.sources import lake as lake_src
from postlens.sources.lake_store import read_lake_records, record_lines, write_lake, write_lake_lines

PARSED_COLUMNS = ("file_path", "position", "message_id", "channel_name", "message_date", "message_text",
                  "views", "forwards", "has_media", "image_path", "reason")


def lake_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every element of every valid lake file as JSON text."""
    return MessageWarehouse(spark, base_dir).scanned.select(
        "file_path", F.col("position").cast("int").alias("position"), "record")


def messages_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lake records, rejects with their reason."""
    parsed = MessageWarehouse(spark, base_dir).parsed
    return parsed.select(*PARSED_COLUMNS).withColumn("position", F.col("position").cast("int"))


def messages_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every exported post row as a lake record."""
    return MessageWarehouse(spark, base_dir).normalized.select(*lk.LAKE_FIELDS)


def messages_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw message table, written to a new location and read back."""
    from postlens.sources.store import write_table
    w = MessageWarehouse(spark, base_dir)
    return write_table(w.raw_full, "raw_messages").select(*w.raw.columns)


def load_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What one lake load did: files read and skipped, records loaded and rejected."""
    return lk.file_load_stats(lake_src.lake_file_status(MessageWarehouse(spark, base_dir).table("lake_files")))


def channel_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder name of every channel name in the export or the channel list."""
    w = MessageWarehouse(spark, base_dir)
    return lk.channel_slugs(w.table("channel_posts"), w.table("channel_list"))


def slug_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folders shared by several channel names."""
    w = MessageWarehouse(spark, base_dir)
    return lk.slug_collisions(lk.channel_slugs(w.table("channel_posts"), w.table("channel_list")))


def latest_per_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest posts of each active listed channel, up to its limit."""
    w = MessageWarehouse(spark, base_dir)
    return lk.latest_per_channel(w.table("channel_posts"), w.table("channel_list"))


def media_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images the scraper must hold and whether each is stored."""
    w = MessageWarehouse(spark, base_dir)
    return lk.media_manifest(w.table("channel_posts"), w.table("image_files").select("path"))


def ingest_stats(spark: SparkSession, base_dir: str,
                 since: dt.datetime = SCRAPE_BATCH_SINCE) -> DataFrame:
    """Posts handled, new and with images per channel for the scrape batch, saved as JSON."""
    from postlens.sources.store import save_report
    w = MessageWarehouse(spark, base_dir)
    existing = w.parsed.filter(F.col("reason").isNull())
    stats = lk.ingest_stats(w.table("channel_posts"), existing, since)
    save_report(stats, "ingest_stats", w.run_time)
    return stats


def export_records(w: MessageWarehouse, run_date: dt.date) -> DataFrame:
    """The export's latest record per post, placed by day and folder."""
    return lk.place_records(lk.latest_records(w.normalized), run_date)


def export_lines(w: MessageWarehouse, run_date: dt.date) -> DataFrame:
    """The export's latest record per post as lake lines."""
    return record_lines(export_records(w, run_date))


def lake_write(spark: SparkSession, base_dir: str, run_date: dt.date = AS_OF,
               lake_root: str | None = None) -> DataFrame:
    """Write the export into a lake (a new one unless ``lake_root`` is given) and read it back."""
    from postlens.session import new_output_dir
    w = MessageWarehouse(spark, base_dir)
    root = lake_root or new_output_dir(spark, "lake")
    write_lake(export_records(w, run_date), root, new_lake=lake_root is None)
    back = read_lake_records(spark, root)
    return back.select("day", "folder", "message_id", "channel_name",
                       lk.positions(back).alias("position"))


def lake_merge(spark: SparkSession, base_dir: str, run_date: dt.date = AS_OF) -> DataFrame:
    """The lake after merging the export batch into the stored records.

    The day and folder partitions that the batch touches are written to a new location.
    """
    from postlens.session import new_output_dir
    from postlens.sources.store import write_table
    w = MessageWarehouse(spark, base_dir)
    batch = write_table(export_lines(w, run_date), "lake_batch")
    merged = write_table(lk.lake_merge(lk.existing_lake_records(w.parsed), batch), "lake_merge")
    write_lake_lines(lk.touched_partitions(merged, batch), new_output_dir(spark, "lake"), new_lake=True)
    return merged.drop("line", *lk.FILE_ORDER)


def message_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each exported post with its period of validity, as a stored table."""
    from postlens.sources.store import write_table
    return write_table(msg.message_history(MessageWarehouse(spark, base_dir).normalized), "message_history")
