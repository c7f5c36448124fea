"""Detection CSV rows to the raw detection table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.slugs import WHITE_SPACE
from postlens.functions.times import utc_timestamp
from postlens.operators.dedup import latest_by_key

CSV_COLUMNS = ("message_id", "channel_name", "image_path", "detected_class", "confidence_score",
               "image_category", "num_detections")
RAW_DETECTION_COLUMNS = ("message_id", "channel_name", "image_path", "detected_class",
                         "confidence_score", "image_category", "num_detections", "loaded_at")
_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
SCORE_TYPE = "decimal(5,4)"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def clean_detection_rows(rows: DataFrame) -> DataFrame:
    """Clean and type detection CSV rows read as text.

    Fields are stripped of outer white space.  Rows whose message_id is not an
    integer, or is 0, or whose channel is blank are dropped (``keep`` false);
    blank paths, classes and categories become null; bad scores and counts
    become null and the row stays.  ``score_text`` keeps the cleaned score text
    for exact decimal rounding.
    """
    s = {c: _strip(F.col(c)) for c in CSV_COLUMNS}
    message_id = F.when(s["message_id"].rlike(_INTEGER), s["message_id"].try_cast("bigint"))
    score_ok = s["confidence_score"].rlike(_DECIMAL)
    typed = rows.select(
        "source_file", F.col("line_no").cast("int").alias("line_no"),
        message_id.alias("message_id"), _blank_to_null(s["channel_name"]).alias("channel_name"),
        _blank_to_null(s["image_path"]).alias("image_path"),
        _blank_to_null(s["detected_class"]).alias("detected_class"),
        F.when(score_ok, s["confidence_score"].try_cast("double")).alias("confidence_score"),
        _blank_to_null(s["image_category"]).alias("image_category"),
        F.when(s["num_detections"].rlike(_INTEGER), s["num_detections"].try_cast("int"))
        .alias("num_detections"),
        F.when(score_ok, s["confidence_score"]).alias("score_text"))
    keep = (F.col("message_id").isNotNull() & (F.col("message_id") != 0)
            & F.col("channel_name").isNotNull())
    return typed.withColumn("keep", keep)


def detections_csv_read(rows: DataFrame) -> DataFrame:
    """Kept rows of ``clean_detection_rows``."""
    return clean_detection_rows(rows).filter(F.col("keep")).drop("keep")


def round_score(text: Column) -> Column:
    """Decimal text rounded to 4 places, half away from zero, as decimal(5,4).

    The rounding works on the exact decimal, not on a double, so '0.69995'
    gives 0.7000.  Values of 10 or more after rounding become null.
    """
    exact = text.try_cast("decimal(38,18)")
    rounded = F.round(exact, 4)
    return F.when(F.abs(rounded) < 10, rounded.cast(SCORE_TYPE))


def detections_upsert(read_rows: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One row per (message_id, channel_name): the last by source_file, then line_no."""
    latest = latest_by_key(read_rows, ["message_id", "channel_name"],
                           [F.col("source_file"), F.col("line_no")],
                           payload=["image_path", "detected_class", "score_text", "image_category",
                                    "num_detections"])
    return latest.select(
        "message_id", "channel_name", "image_path", "detected_class",
        round_score(F.col("score_text")).alias("confidence_score"), "image_category",
        "num_detections", utc_timestamp(loaded_at).alias("loaded_at"))


def summary_as_text(summary: DataFrame) -> DataFrame:
    """Image summaries as the seven CSV text fields."""
    return summary.select(
        F.col("message_id").cast("string").alias("message_id"), "channel_name", "image_path",
        "detected_class", F.col("confidence_score").cast("string").alias("confidence_score"),
        "image_category", F.col("num_detections").cast("string").alias("num_detections"))


def load_counts(cleaned: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows read, dropped (no usable id or channel) and loaded into the raw table."""
    read = cleaned.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.col("keep")).alias("rows_dropped"))
    table = loaded.agg(F.count(F.lit(1)).alias("rows_loaded"))
    both = read.select(F.struct("*").alias("r")).unionByName(table.select(F.struct("*").alias("t")),
                                                              allowMissingColumns=True)
    folded = both.agg(F.max("r").alias("r"), F.max("t").alias("t"))
    return folded.select("r.rows_read", "r.rows_dropped", "t.rows_loaded")
