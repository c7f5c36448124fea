"""Building the message warehouse from the lake and the export.

``MessageWarehouse`` wires lake scan, parsing, upsert, staging, both
dimensions and the message fact as lazy DataFrames over one data folder.
Jobs pick the parts they need; Catalyst prunes the rest and reuses shared
shuffles within one plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import detections as dt_ops
from postlens.operators import messages as msg
from postlens.operators import warehouse as wh
from postlens.plans.defaults import RUN_TIME
from postlens.sources.lake import lake_scan
from postlens.sources.store import write_table
from postlens.sources.tables import read_table


@dataclass
class MessageWarehouse:
    spark: SparkSession
    base_dir: str
    run_time: dt.datetime = RUN_TIME

    def __post_init__(self) -> None:
        from postlens.session import ensure_utc
        ensure_utc(self.spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def materialized(self, text: bool = True) -> "MessageWarehouse":
        """Store the raw message table so that every later part starts from it.

        For jobs that use the warehouse in several branches or actions: the
        lake parse and the upsert then run once.  The table goes to the
        shared work folder, so it survives the loss of executors, and later parts
        read only the columns they need.  Jobs that only count leave the ``text`` out.
        """
        raw = self.raw if text else self.raw.withColumn("message_text", F.lit(""))
        self.__dict__["raw"] = write_table(raw, "raw_messages")
        return self

    @cached_property
    def scanned(self) -> DataFrame:
        return lake_scan(self.table("lake_files"))

    @cached_property
    def parsed(self) -> DataFrame:
        return msg.parse_lake_records(self.scanned)

    @cached_property
    def normalized(self) -> DataFrame:
        return msg.normalize_posts(self.table("channel_posts"))

    @cached_property
    def raw_full(self) -> DataFrame:
        """Raw message table with raw_data (lake records as current, export as batch)."""
        current = msg.current_from_lake(self.parsed)
        batch = msg.typed_batch(self.normalized, self.run_time)
        return msg.upsert_messages(current, batch)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw message table without the audit copy, for staging and reports."""
        current = msg.current_from_lake(self.parsed)
        batch = msg.typed_batch(self.normalized, self.run_time)
        return msg.upsert_messages(current, batch, keep_raw_data=False).select(*msg.RAW_COLUMNS)

    @cached_property
    def stg(self) -> DataFrame:
        return wh.stg_messages(self.raw).select(*wh.STG_COLUMNS)

    @cached_property
    def channels(self) -> DataFrame:
        return wh.dim_channels(self.stg)

    @cached_property
    def dates(self) -> DataFrame:
        return wh.dim_dates(self.spark)

    @cached_property
    def facts_named(self) -> DataFrame:
        """The message fact with channel_name kept for reports."""
        return wh.fct_messages(self.stg, self.dates, keep_channel_name=True)

    @cached_property
    def facts(self) -> DataFrame:
        return self.facts_named.select(*wh.FACT_COLUMNS)


class DetectionWarehouse(MessageWarehouse):
    """Message warehouse plus the raw detection table and the detection fact."""

    @cached_property
    def detection_rows(self) -> DataFrame:
        return dt_ops.clean_detection_rows(self.table("detection_csv"))

    @cached_property
    def raw_detections(self) -> DataFrame:
        kept = self.detection_rows.filter(F.col("keep")).drop("keep")
        return dt_ops.detections_upsert(kept, self.run_time)

    @cached_property
    def detections(self) -> DataFrame:
        return wh.fct_image_detections(self.raw_detections, self.facts)

    @cached_property
    def detections_named(self) -> DataFrame:
        return wh.with_channel_names(self.detections, self.channels)


def stg_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows of the raw message table built from the lake and the export."""
    return MessageWarehouse(spark, base_dir).stg


def surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashed key of every staged message."""
    return wh.message_keys(MessageWarehouse(spark, base_dir).stg)


def dim_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The channel dimension."""
    return MessageWarehouse(spark, base_dir).channels


def dim_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar dimension, 2020-01-01 to 2030-12-31 (independent of the data)."""
    return wh.dim_dates(spark)


def fct_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message fact."""
    return MessageWarehouse(spark, base_dir).facts


def raw_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw message table (upsert of the export over the lake records)."""
    return MessageWarehouse(spark, base_dir).raw


def raw_table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, distinct channels and the earliest and latest post time of the raw table."""
    raw = MessageWarehouse(spark, base_dir).raw
    return raw.agg(F.count(F.lit(1)).alias("total_messages"),
                   F.count_distinct("channel_name").alias("unique_channels"),
                   F.min("message_date").alias("earliest_message"),
                   F.max("message_date").alias("latest_message"))
