"""Image enrichment jobs: scan, keys, detection, classification, CSV and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import detections as dt_ops
from postlens.operators import images as img
from postlens.operators import lake as lk
from postlens.operators import warehouse as wh
from postlens.plans.detections import DetectionWarehouse
from postlens.session import new_output_dir
from postlens.sources.detection_csv import read_detection_csv, write_detection_csv
from postlens.sources.images import image_scan as scan_images
from postlens.sources.store import save_report, write_table


def _images(spark: SparkSession, base_dir: str) -> DataFrame:
    return DetectionWarehouse(spark, base_dir).table("image_files")


def image_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image files by extension, any letter case."""
    return scan_images(_images(spark, base_dir)).select("path", "length", "modification_time")


def image_file_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format and status of every image file; the number of files per status is saved as a report."""
    w = DetectionWarehouse(spark, base_dir)
    checked = img.image_file_check(scan_images(w.table("image_files")))
    save_report(checked.groupBy("status").agg(F.count(F.lit(1)).alias("files")), "image_file_status", w.run_time)
    return checked


def image_path_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Message id and folder of each listed image, from its path."""
    return img.image_path_keys(scan_images(_images(spark, base_dir)).select("path"))


def image_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category and score of each image from its latest detector run."""
    return img.image_classify(DetectionWarehouse(spark, base_dir).table("detector_boxes"))


def image_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One detection record per keyed image with detector output."""
    w = DetectionWarehouse(spark, base_dir)
    keys = img.image_path_keys(scan_images(w.table("image_files")).select("path"))
    return img.image_summary(keys, w.table("detector_boxes"))


def detections_csv_write(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write image summaries as a detection CSV and read it back as text."""
    target = path or new_output_dir(spark, "detections_csv")
    write_detection_csv(dt_ops.summary_as_text(image_summary(spark, base_dir)), target)
    return read_detection_csv(spark, target).select(*dt_ops.CSV_COLUMNS)


def detections_csv_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned and typed detection CSV rows; rows without usable keys dropped.

    The numbers of rows read and dropped are saved as a JSON report.
    """
    w = DetectionWarehouse(spark, base_dir)
    counts = w.detection_rows.agg(F.count(F.lit(1)).alias("rows_read"),
                                  F.count_if(~F.col("keep")).alias("rows_dropped"))
    save_report(counts, "detection_read_counts", w.run_time)
    return dt_ops.detections_csv_read(w.table("detection_csv")).drop("score_text")


def detections_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw detection table, last file line winning per key, written to a new location and read back."""
    return write_table(DetectionWarehouse(spark, base_dir).raw_detections, "raw_detections")


def detection_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load detection CSV rows into a newly written raw detection table.

    The rows read, dropped and loaded are saved beside it as a JSON report.
    """
    w = DetectionWarehouse(spark, base_dir)
    loaded = write_table(w.raw_detections, "raw_detections")
    save_report(dt_ops.load_counts(w.detection_rows, loaded), "detection_load_counts", w.run_time)
    return loaded


def enrichment_detections(w: DetectionWarehouse) -> DataFrame:
    """Raw detections after upserting the fresh image summaries over the loaded table.

    Folder names are mapped back to the channel name when exactly one name has
    that folder, so channels whose folder differs from their name keep their images.
    """
    slugs = lk.channel_slugs(w.table("channel_posts"), w.table("channel_list"))
    unique_folder = (slugs.groupBy("folder").agg(F.count(F.lit(1)).alias("n"), F.min("channel_name").alias("name"))
                          .filter(F.col("n") == 1).select("folder", "name"))

    def renamed(df):
        return (df.join(unique_folder, df["channel_name"] == unique_folder["folder"], "left")
                  .withColumn("channel_name", F.coalesce("name", "channel_name")).drop("folder", "name"))

    keys = img.image_path_keys(scan_images(w.table("image_files")).select("path"))
    batch = renamed(img.image_summary(keys, w.table("detector_boxes")))
    current = renamed(w.raw_detections)
    from postlens.operators.dedup import latest_by_key
    both = (batch.select("message_id", "channel_name", "image_path", "detected_class",
                         F.col("confidence_score").cast("string").alias("score_text"), "image_category",
                         "num_detections", F.lit(1).alias("p"))
            .unionByName(current.select("message_id", "channel_name", "image_path", "detected_class",
                                        F.col("confidence_score").cast("string").alias("score_text"),
                                        "image_category", "num_detections", F.lit(0).alias("p"))))
    latest = latest_by_key(both, ["message_id", "channel_name"], [F.col("p"), F.col("image_path")],
                           payload=["image_path", "detected_class", "score_text", "image_category", "num_detections"])
    from postlens.functions.times import utc_timestamp
    return latest.select("message_id", "channel_name", "image_path", "detected_class",
                         dt_ops.round_score(F.col("score_text")).alias("confidence_score"),
                         "image_category", "num_detections", utc_timestamp(w.run_time).alias("loaded_at"))


def image_enrichment_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert fresh image summaries into the raw detections and rebuild the detection fact.

    The fact is written in full and its declared checks (mandatory keys and
    relationships to the message fact and both dimensions) are saved as a report.
    """
    from postlens.operators import quality as q
    from postlens.plans.quality import NOT_NULL, RELATIONSHIPS
    w = DetectionWarehouse(spark, base_dir).materialized()
    raw = write_table(enrichment_detections(w), "raw_detections")
    fact = write_table(wh.fct_image_detections(raw, w.facts), "fct_image_detections")
    objects = {"fct_image_detections": fact, "fct_messages": w.facts, "dim_channels": w.channels,
               "dim_dates": w.dates}
    nulls = q.check_not_null(objects, [p for p in NOT_NULL if p[0] == "fct_image_detections"])
    orphans = q.check_relationships(objects, [r for r in RELATIONSHIPS if r[0] == "fct_image_detections"])
    checks = (nulls.select(F.lit("not_null").alias("check_type"), "object_name", "column_name", "failures")
              .unionByName(orphans.groupBy("object_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
                           .select(F.lit("relationships").alias("check_type"), "object_name", "column_name",
                                   "failures")))
    save_report(checks, "detection_checks", w.run_time)
    return fact


def image_post_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored image files against posts that should have images."""
    w = DetectionWarehouse(spark, base_dir)
    files = (img.image_path_keys(scan_images(w.table("image_files")).select("path"))
             .groupBy("folder", "message_id").agg(F.count(F.lit(1)).alias("files")))
    from postlens.functions.slugs import channel_folder
    posts = (lk.posts_with_images(w.table("channel_posts"))
             .select(channel_folder(F.col("channel_name")).alias("folder"), "message_id").distinct()
             .withColumn("has_post", F.lit(True)))
    both = files.join(posts, ["folder", "message_id"], "full_outer")
    return both.select("folder", "message_id", F.col("files").isNotNull().alias("has_file"),
                       F.coalesce("has_post", F.lit(False)).alias("has_post"),
                       F.coalesce("files", F.lit(0)).alias("files"))
