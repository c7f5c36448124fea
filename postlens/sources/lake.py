"""The JSON message lake: one JSON array of records per day and channel folder.

Files are laid out as ``<root>/<scrape folder>/YYYY-MM-DD/<folder>.json``.  The
lake is read from a listing of files with their text (``file_path``, ``body``,
``written_at``), as ``spark.read.text(..., wholetext=True)`` or a file table
gives it, so that one malformed file never fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAKE_SUFFIX = ".json"
JSON_WHITE_SPACE = " \t\r\n"


def _array_elements(body: Column) -> Column:
    """The elements of a JSON array as variants, or null if the body is anything else.

    Each element is a value of its own, so the size of a file is not bounded by that of one parsed value.  The parser stops
    after the first complete value; inside a frame it has to read on, and text after the array makes the frame
    invalid or gives it a second element.  Single quotes and NaN are no JSON.
    """
    core = F.trim(body, F.lit(JSON_WHITE_SPACE))
    framed = F.from_json(F.concat(F.lit('{"a":['), core, F.lit("]}")), "a array<array<variant>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}).getField("a")
    return F.when(core.startswith("[") & core.endswith("]") & (F.size(framed) == 1), F.element_at(framed, 1))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer tasks than the cluster has cores.

    A lake listing held in a few large files arrives in a few tasks; parsing
    is the costly step, so such inputs are redistributed first.  Inputs that
    already have enough partitions are left as they are (no extra shuffle),
    and so are streams, whose micro-batches Spark sizes itself.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_lake_text(spark: SparkSession, root: str) -> DataFrame:
    """List every lake file under ``root`` recursively with its whole text."""
    files = (spark.read.option("recursiveFileLookup", "true").option("wholetext", "true")
             .text(root))
    return files.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("value").alias("body"),
                        F.col("_metadata.file_modification_time").alias("written_at"))


def lake_file_status(lake_files: DataFrame) -> DataFrame:
    """Per lake file (path ending in '.json'): its records as variants, or null when bad.

    A file is bad when its text is not valid JSON (truncated, empty) or its top
    level is not an array; bad files are kept here so they can be counted.
    """
    files = spread(lake_files.filter(F.col("file_path").endswith(LAKE_SUFFIX)))
    return files.select("file_path", "written_at", _array_elements(F.col("body")).alias("elements"))


def lake_scan(lake_files: DataFrame) -> DataFrame:
    """One row per element of every valid lake file.

    Columns: file_path, written_at, position (0-based), element (variant) and
    record (the element as JSON text).  '[]' gives no rows; elements keep every
    field, unknown and wrongly typed ones included.
    """
    status = lake_file_status(lake_files).filter(F.col("elements").isNotNull())
    return (status.select("file_path", "written_at", F.posexplode("elements").alias("position", "element"))
            .withColumn("record", F.to_json("element")))


def file_day_and_folder(file_path: Column) -> tuple[Column, Column]:
    """The day ('YYYY-MM-DD') and folder a lake file belongs to, from its path."""
    parts = F.split(file_path, "/", -1)
    n = F.size(parts)
    name = F.element_at(parts, n)
    folder = F.regexp_replace(name, r"\.json\z", "")
    day = F.when(n > 1, F.try_element_at(parts, F.greatest(n - 1, F.lit(1))))
    return day, folder
