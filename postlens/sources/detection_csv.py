"""Detection CSV files: seven text columns with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_SCHEMA = ("message_id string, channel_name string, image_path string, detected_class string, "
              "confidence_score string, image_category string, num_detections string")


def write_detection_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows as CSV: header always, '"' quoting with doubled quotes.

    Fields holding commas, quotes or newlines are quoted, so no row is split, and white
    space around a field stays.
    """
    (rows.write.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .mode("overwrite").option("header", "true").option("quote", '"')
         .option("escape", '"').option("encoding", "UTF-8").csv(path))


def read_detection_csv(spark: SparkSession, path: str) -> DataFrame:
    """All CSV rows under ``path`` as text, with source file and 1-based data line.

    Files are read whole (quoted fields may span lines), so each file is one
    task and its rows arrive in order; a missing path gives no rows.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], f"source_file string, line_no int, {CSV_SCHEMA}")
    rows = (spark.read.schema(CSV_SCHEMA).option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"').csv(path)
            .withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("seq", F.monotonically_increasing_id()))
    line = F.row_number().over(Window.partitionBy("source_file").orderBy("seq")).cast("int")
    return rows.select("source_file", line.alias("line_no"), *[c.split()[0] for c in CSV_SCHEMA.split(", ")])
