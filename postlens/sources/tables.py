"""Access to the input tables of a data folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "channel_list",      # configured channels
    "channel_posts",     # exported posts, one row per fetch
    "lake_files",        # files of the JSON message lake
    "image_files",       # binary listing of the image folders
    "detector_boxes",    # object detector output per image
    "detection_csv",     # rows of detection CSV files, as text
    "report_requests",   # report requests to answer in batch
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; projections and filters applied later reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))
