"""Streaming jobs over a data folder: each input table is read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.session import ensure_utc
from postlens.sources.tables import table_path
from postlens.streaming import lake as s_lake
from postlens.streaming import messages as s_msg


def stream_message_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw message table kept current from the export stream."""
    ensure_utc(spark)
    return s_msg.stream_message_upsert_job(spark, table_path(base_dir, "channel_posts"))


def stream_channel_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and views per channel and day, corrected as late copies arrive."""
    ensure_utc(spark)
    return s_msg.stream_channel_daily_counts_job(spark, table_path(base_dir, "channel_posts"))


def stream_lake_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records and rejects of every lake file, each file loaded once."""
    ensure_utc(spark)
    return s_lake.stream_lake_file_ingest_job(spark, table_path(base_dir, "lake_files"))
