"""The message lake written by Spark: JSON Lines, one directory per day and folder.

A partition directory ``day=YYYY-MM-DD/folder=<folder>`` holds one file of
UTF-8 JSON records sorted by message id.  Records are stored as JSON text, so
stored records that a merge keeps are rewritten exactly as they were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_RECORD_SCHEMA = (
    "message_id bigint, channel_name string, message_date string, message_text string, views int, "
    "forwards int, has_media boolean, image_path string, "
    "_raw struct<id:bigint,date:string,message:string,views:int,forwards:int,media:boolean,"
    "entities:array<string>>")
RECORD_FIELDS = ("message_id", "channel_name", "message_date", "message_text", "views", "forwards",
                 "has_media", "image_path", "_raw")


def record_lines(records: DataFrame) -> DataFrame:
    """Lake records (with day and folder) as JSON text lines; null fields are kept."""
    line = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    return records.select("day", "folder", "message_id", "channel_name", line.alias("line"))


def _write_tasks(df: DataFrame) -> int:
    """Tasks for a partitioned lake write.

    Each day and folder becomes one file, so the work grows with the number of
    partitions rather than with bytes; an explicit count keeps adaptive
    execution from folding a write of many small files into a few tasks.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 8 * spark.sparkContext.defaultParallelism)


def write_lake_lines(lines: DataFrame, root: str, new_lake: bool = False) -> None:
    """Write lines (day, folder, message_id, channel_name, line) into the lake at ``root``.

    Each day and folder is written by one task, sorted by id, so it becomes one
    file.  Only the partitions present in ``lines`` are replaced (dynamic
    partition overwrite); every other partition is left as it is.  For a
    ``new_lake`` (an empty or missing folder) the files are written in place,
    skipping the staging that protects existing partitions.
    """
    writer = (lines.repartition(_write_tasks(lines), "day", "folder")
              .sortWithinPartitions("day", "folder", "message_id", "channel_name")
              .select(F.col("line").alias("value"), "day", "folder")
              .write.option("encoding", "UTF-8").partitionBy("day", "folder"))
    if new_lake:
        writer.mode("append").text(root)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(root)


def write_lake(records: DataFrame, root: str, new_lake: bool = False) -> None:
    """Write lake records (with day and folder) into the lake at ``root``."""
    write_lake_lines(record_lines(records), root, new_lake)


def read_lake_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line with its day and folder (partition values kept as text).

    Spark stores an empty partition value as a missing one; it comes back as the empty text.
    """
    return (spark.read.option("basePath", root).schema("value string, day string, folder string")
                 .text(root).withColumn("folder", F.coalesce("folder", F.lit(""))))


def stored_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the lake at ``root`` as a merge takes them: day, folder, message_id, channel_name, line.

    A lake that does not exist yet has none.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], "day string, folder string, message_id bigint, channel_name string, line string")
    record = F.try_parse_json("value")
    return read_lake_lines(spark, root).select(
        "day", "folder", F.try_variant_get(record, "$.message_id", "string").try_cast("bigint").alias("message_id"),
        F.try_variant_get(record, "$.channel_name", "string").alias("channel_name"), F.col("value").alias("line"))


def read_lake_records(spark: SparkSession, root: str) -> DataFrame:
    """The lake at ``root`` parsed with the declared record schema, plus day and folder."""
    lines = read_lake_lines(spark, root)
    return lines.select(F.from_json("value", LAKE_RECORD_SCHEMA).alias("r"), "day", "folder").select(
        "r.*", "day", "folder")
