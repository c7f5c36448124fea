"""The detection side of the warehouse and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import analyses as an
from postlens.operators import reports as rp
from postlens.operators import trends
from postlens.plans.published import opened
from postlens.plans.warehouse import DetectionWarehouse


def fct_image_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The image detection fact built from the detection CSV rows."""
    return opened(spark, base_dir).detections


def visual_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline numbers of the visual content report."""
    return rp.visual_totals(opened(spark, base_dir).detections)


def visual_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images per image category."""
    return rp.visual_category_counts(opened(spark, base_dir).detections)


def top_detected_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent top classes."""
    return rp.top_detected_classes(opened(spark, base_dir).detections)


def engagement_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean views and forwards per image category."""
    return rp.engagement_by_category(opened(spark, base_dir).detections)


def visual_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole visual content report as one nested row.

    Its four parts read one checkpointed detection fact.
    """
    w = opened(spark, base_dir)
    from postlens.session import work_root
    work_root(spark)
    return rp.visual_report(w.detections.checkpoint())


def channel_visual_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Images analysed and category counts per channel."""
    return an.channel_visual_profile(opened(spark, base_dir).detections_named)


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean views, forwards and confidence per image category."""
    return an.category_performance(opened(spark, base_dir).detections)


def confident_detections(spark: SparkSession, base_dir: str, min_conf: float = 0.7,
                         limit: int = 20) -> DataFrame:
    """Most frequent channel and class pairs among confident detections."""
    return an.confident_detections(opened(spark, base_dir).detections_named, min_conf, limit)


def channel_visual_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel and image category: images and mean views and forwards."""
    return an.channel_visual_engagement(opened(spark, base_dir).detections_named)


def layer_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the raw message table and of both facts."""
    w = DetectionWarehouse(spark, base_dir).materialized(text=False)
    return an.layer_row_counts(w.raw, w.facts, w.detections)


def unlinked_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw detections the detection fact loses, with the reason."""
    w = DetectionWarehouse(spark, base_dir)
    raw = w.raw_detections.select("message_id", "channel_name")
    named = raw.join(w.channels.select("channel_name", "channel_key"), "channel_name", "left")
    per_fact = w.facts.select("message_id", "channel_key", "has_image")
    matched = named.join(per_fact, ["message_id", "channel_key"], "left")
    reason = (F.when(F.col("channel_key").isNull(), "unknown_channel")
               .when(F.col("has_image").isNull(), "no_message")
               .when(~F.col("has_image"), "no_image"))
    return matched.select("message_id", "channel_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def engagement_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Engagement by channel, month and image category with every subtotal."""
    w = opened(spark, base_dir)
    return trends.engagement_rollup(w.facts_named, w.detections, w.dates)
