"""Loading lake files as they appear, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.dedup import latest_by_key
from postlens.operators.messages import parse_lake_records
from postlens.session import new_output_dir
from postlens.sources.lake import lake_scan
from postlens.streaming.common import BATCH_BYTES, LAKE_FILES_SCHEMA, batch_sink, parquet_stream, read_batches, run_to_end

PARSED_SCHEMA = ("file_path string, position int, message_id bigint, channel_name string, "
                 "message_date timestamp, message_text string, views int, forwards int, has_media boolean, "
                 "image_path string, raw_data string, reason string, batch int")
OUTPUT_COLUMNS = ("file_path", "position", "message_id", "channel_name", "message_date", "message_text",
                  "views", "forwards", "has_media", "image_path", "reason")


def lake_text_stream(spark: SparkSession, root: str) -> DataFrame:
    """New lake files under ``root`` as (file_path, body, written_at); the file source
    records processed files in the checkpoint, so each file is read once."""
    return (spark.readStream.format("text").option("wholetext", "true")
            .option("recursiveFileLookup", "true").load(root)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("body"),
                    F.col("_metadata.file_modification_time").alias("written_at")))


def stream_lake_file_ingest(files_stream: DataFrame, output_root: str, checkpoint: str) -> None:
    """Parse each new lake file into typed records and rejects (stateless per file)."""
    parsed = parse_lake_records(lake_scan(files_stream)).select(
        "file_path", F.col("position").cast("int").alias("position"), "message_id", "channel_name",
        "message_date", "message_text", "views", "forwards", "has_media", "image_path", "raw_data", "reason")
    run_to_end(parsed.writeStream.outputMode("append").foreachBatch(batch_sink(output_root)), checkpoint)


def ingested_records(spark: SparkSession, output_root: str) -> DataFrame:
    """All records loaded so far, one per (file_path, position) even if a file came twice."""
    rows = read_batches(spark, output_root, PARSED_SCHEMA)
    return latest_by_key(rows, ["file_path", "position"], [F.col("batch")],
                         payload=list(OUTPUT_COLUMNS[2:])).select(*OUTPUT_COLUMNS)


def stream_lake_file_ingest_job(spark: SparkSession, lake_files_path: str) -> DataFrame:
    """Run the lake file stream from ``lake_files_path`` into fresh records; return them."""
    root = new_output_dir(spark, "stream_lake_ingest")
    stream_lake_file_ingest(parquet_stream(spark, lake_files_path, LAKE_FILES_SCHEMA, bytes_per_trigger=BATCH_BYTES),
                            f"{root}/records", f"{root}/checkpoint")
    return ingested_records(spark, f"{root}/records")
