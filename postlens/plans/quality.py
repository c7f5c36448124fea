"""The warehouse's declared checks and the quality gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import quality as q
from postlens.plans.defaults import RUN_TIME
from postlens.plans.detections import DetectionWarehouse

# Mandatory columns of each published object.
NOT_NULL = (
    ("stg_messages", "message_id"), ("stg_messages", "channel_name"), ("stg_messages", "message_date"),
    ("dim_channels", "channel_key"), ("dim_channels", "channel_name"),
    ("dim_dates", "date_key"), ("dim_dates", "full_date"),
    ("fct_messages", "message_id"), ("fct_messages", "channel_key"), ("fct_messages", "date_key"),
    ("fct_messages", "views"), ("fct_messages", "forwards"),
    ("fct_image_detections", "message_id"), ("fct_image_detections", "channel_key"),
    ("fct_image_detections", "date_key"),
)
# Columns declared unique; fct_messages is declared unique on the id alone.
UNIQUE = (
    ("dim_channels", ("channel_key",)), ("dim_channels", ("channel_name",)),
    ("dim_dates", ("date_key",)), ("dim_dates", ("full_date",)),
    ("fct_messages", ("message_id",)),
)
# Star-schema relationships: child object, child column, parent object, parent column.
RELATIONSHIPS = (
    ("fct_messages", "channel_key", "dim_channels", "channel_key"),
    ("fct_messages", "date_key", "dim_dates", "date_key"),
    ("fct_image_detections", "message_id", "fct_messages", "message_id"),
    ("fct_image_detections", "channel_key", "dim_channels", "channel_key"),
    ("fct_image_detections", "date_key", "dim_dates", "date_key"),
)


def warehouse_objects(w: DetectionWarehouse) -> dict[str, DataFrame]:
    return {"stg_messages": w.stg, "dim_channels": w.channels, "dim_dates": w.dates,
            "fct_messages": w.facts, "fct_image_detections": w.detections}


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared mandatory columns that hold nulls."""
    r = q.check_not_null(warehouse_objects(DetectionWarehouse(spark, base_dir)), NOT_NULL)
    return r.filter("failures > 0")


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values repeating in columns declared unique."""
    return q.check_unique(warehouse_objects(DetectionWarehouse(spark, base_dir)), UNIQUE)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Foreign keys without a parent row."""
    return q.check_relationships(warehouse_objects(DetectionWarehouse(spark, base_dir)), RELATIONSHIPS)


def check_no_future_messages(spark: SparkSession, base_dir: str,
                             as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """Staged posts dated after the reporting moment."""
    return q.check_no_future_messages(DetectionWarehouse(spark, base_dir).stg, as_of)


def check_no_negative_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged posts with negative views."""
    return q.check_no_negative_views(DetectionWarehouse(spark, base_dir).stg)


def report_for(objects: dict[str, DataFrame], as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """All declared checks of the given objects; those of absent ones are left out."""
    return q.quality_report(objects, [c for c in NOT_NULL if c[0] in objects], [c for c in UNIQUE if c[0] in objects],
                            [c for c in RELATIONSHIPS if c[0] in objects], as_of)


def quality_report(spark: SparkSession, base_dir: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """All 27 checks with their failure counts, run over freshly published marts.

    The checks read the stored tables, as they do after a build, instead of
    recomputing the warehouse once per check.  The report is saved with the
    run time; ``operators.quality.enforce`` fails a build on it.
    """
    from postlens.plans.runs import publish
    from postlens.sources.store import save_report, write_table
    w = DetectionWarehouse(spark, base_dir)
    report = write_table(report_for(publish(w).tables, as_of), "quality_report")
    save_report(report, "quality_report_json", w.run_time)
    return report
