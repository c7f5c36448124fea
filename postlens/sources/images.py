"""The image folders, read as a binary file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions of image files, compared in lower case.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "gif", "webp")


def read_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with path, modification_time, length and content.

    A missing folder gives no rows.  Spark's file listing skips names starting
    with '_' or '.', and content is only read for the rows a query keeps.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame(
            [], "path string, modification_time timestamp, length bigint, content binary")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def file_extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the last segment ('/' or '\\' separate)."""
    last = F.regexp_extract(path, r"([^/\\]*)\z", 1)
    return F.lower(F.regexp_extract(last, r"\.([^.]*)\z", 1))


def image_scan(image_files: DataFrame) -> DataFrame:
    """Image files by extension, any letter case; content is not checked here."""
    return image_files.filter(file_extension(F.col("path")).isin(*IMAGE_EXTENSIONS))
