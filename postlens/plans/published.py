"""Publishing the marts in versions, and reading reports from them instead of from the lake."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import backfill as bf
from postlens.operators import messages as msg
from postlens.operators import refresh as rf
from postlens.operators import warehouse as wh
from postlens.plans.warehouse import DetectionWarehouse
from postlens.session import new_output_dir
from postlens.sources.store import write_table
from postlens.sources.versions import publish_version, version_folder, versions


class LakeWarehouse(DetectionWarehouse):
    """The warehouse as the lake alone gives it, before any export is loaded."""

    @cached_property
    def raw(self) -> DataFrame:
        batch = msg.typed_batch(self.normalized.limit(0), self.run_time)
        return msg.upsert_messages(msg.current_from_lake(self.parsed), batch, keep_raw_data=False).select(*msg.RAW_COLUMNS)


class PublishedWarehouse(DetectionWarehouse):
    """Published marts behind the warehouse's interface: ``base_dir`` is the folder they were published under.

    The version is chosen once, when the first table is read, so no report mixes two of them.
    """

    version: int | None = None

    @cached_property
    def folder(self) -> str:
        return version_folder(self.spark, self.base_dir, self.version)

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def channels(self) -> DataFrame:
        return self.mart("dim_channels")

    @cached_property
    def dates(self) -> DataFrame:
        return self.mart("dim_dates")

    @cached_property
    def facts(self) -> DataFrame:
        return self.mart("fct_messages")

    @cached_property
    def facts_named(self) -> DataFrame:
        return wh.with_channel_names(self.facts, self.channels)

    @cached_property
    def detections(self) -> DataFrame:
        return self.mart("fct_image_detections")

    @property
    def stg(self) -> DataFrame:
        raise LookupError("published marts hold no staging rows; name the data folder instead")

    raw = raw_full = parsed = stg


def opened(spark: SparkSession, folder: str, version: int | None = None) -> DetectionWarehouse:
    """The warehouse behind a folder: published marts if it holds any, else the tables of a data folder."""
    if version is None and not versions(spark, folder):
        return DetectionWarehouse(spark, folder)
    warehouse = PublishedWarehouse(spark, folder)
    warehouse.version = version
    return warehouse


def publish_marts_as_version(w: DetectionWarehouse, root: str) -> int:
    """Build all marts of a warehouse as a new version under ``root``, which readers then switch to; its number.

    Each mart is built from those already stored, so the lake is read once.
    """
    def write(folder: str) -> None:
        stg = write_table(w.stg, "staging")
        write_table(wh.dim_channels(stg), "marts", f"{folder}/dim_channels")
        dates = write_table(w.dates, "marts", f"{folder}/dim_dates")
        facts = write_table(wh.fct_messages(stg, dates), "marts", f"{folder}/fct_messages")
        write_table(wh.fct_image_detections(w.raw_detections, facts), "marts", f"{folder}/fct_image_detections")
    return publish_version(w.spark, root, write)


def compare_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every channel of every published version with its posts, views and detections; ``is_current`` marks the version readers get."""
    found, result = versions(spark, root), None
    for number in found:
        w = opened(spark, root, number)
        posts = w.facts.groupBy("channel_key").agg(F.count(F.lit(1)).alias("fact_messages"), F.sum("views").alias("total_views"))
        images = w.detections.groupBy("channel_key").agg(F.count(F.lit(1)).alias("image_detections"))
        none = F.lit(0).cast("bigint")
        rows = (w.channels.join(posts, "channel_key", "left").join(images, "channel_key", "left")
                .select(F.lit(number).alias("version"), F.lit(number == found[-1]).alias("is_current"), "channel_name", "total_messages",
                        *[F.coalesce(c, none).alias(c) for c in ("fact_messages", "total_views", "image_detections")]))
        result = rows if result is None else result.unionByName(rows)
    return result


def _from_one_parse(spark: SparkSession, base_dir: str) -> tuple[LakeWarehouse, DetectionWarehouse]:
    """The warehouse before and after the export is loaded, on one stored parse of the lake."""
    before, after = LakeWarehouse(spark, base_dir), DetectionWarehouse(spark, base_dir)
    before.__dict__["parsed"] = after.__dict__["parsed"] = write_table(before.parsed.drop("raw_data").withColumn("raw_data", F.lit(None).cast("string")), "lake_records")
    return before, after


def publish_mart_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the marts before and after the export is loaded, and compare the channels of both versions."""
    root = new_output_dir(spark, "published")
    for w in _from_one_parse(spark, base_dir):
        publish_marts_as_version(w, root)
    return compare_versions(spark, root)


def incremental_fact_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the export into a message fact stored by day, rewriting only the days it changes; what changed on each.

    A fact that ``root`` already holds is refreshed.  A new one starts from the lake alone.
    """
    before, after = _from_one_parse(spark, base_dir)
    root = root or new_output_dir(spark, "fact")
    if not versions(spark, root):
        rf.refresh_fact(before.facts, root)
    return rf.refresh_fact(after.facts, root)


def daily_load_backfill(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the export into the raw message table day by day; what each day's run changed.

    The first run finds the table as the lake gives it.  A table that ``root`` already holds gets only the days it lacks.
    """
    w = LakeWarehouse(spark, base_dir)
    return bf.backfill(w.raw, msg.typed_batch(w.normalized, w.run_time), root or new_output_dir(spark, "backfill"))
