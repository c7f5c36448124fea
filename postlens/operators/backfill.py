"""Catching up on missed daily loads: the export goes into the raw message table day by day, with a log of what each run changed.

The table and the log are published together as one version (see ``sources.versions``).  A backfill that stops halfway leaves
the version before it, and the next one goes on after the last run in that version's log, so no run is lost or repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.operators.dedup import latest_by_key
from postlens.operators.messages import MESSAGE_KEY, RAW_COLUMNS, latest_fetch_order
from postlens.sources.store import write_table
from postlens.sources.versions import publish_tables, version_folder, versions


def daily_batches(batch: DataFrame) -> DataFrame:
    """The newest copy of each post per UTC day of ``fetched_at``, as raw rows with ``run_date``."""
    return latest_by_key(batch.withColumn("run_date", F.to_date("fetched_at")), ["run_date", *MESSAGE_KEY], latest_fetch_order(),
                         payload=list(RAW_COLUMNS[2:]))


def run_log(rows: DataFrame) -> DataFrame:
    """What each run changed; ``rows`` holds the batches of all runs, and with a null ``run_date`` the table before them.

    A post is compared with its copy in the run before that had it, which is what the table then held.  Texts travel as
    SHA-256, so all runs are compared in one shuffle, however many days there are.
    """
    said = F.struct("message_date", F.sha2("message_text", 256).alias("text"), "views", "forwards", "has_media", "image_path")
    in_time = Window.partitionBy(*MESSAGE_KEY).orderBy(F.col("run_date").asc_nulls_first())
    compared = rows.select("run_date", *MESSAGE_KEY, said.alias("now")).withColumn("before", F.lag("now").over(in_time))
    new, same = F.col("before").isNull(), F.col("now").eqNullSafe(F.col("before"))
    runs = compared.groupBy("run_date").agg(F.count(F.lit(1)).alias("batch_posts"), F.count_if(new).alias("new_posts"),
                                            F.count_if(~new & ~same).alias("changed_posts"), F.count_if(same).alias("unchanged_posts"))
    so_far = Window.orderBy(F.col("run_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    return runs.withColumn("total_posts", F.sum("new_posts").over(so_far)).filter(F.col("run_date").isNotNull())


def stored_runs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The raw message table under ``root`` and the log of the runs that made it."""
    folder = version_folder(spark, root)
    return spark.read.parquet(f"{folder}/raw_messages"), spark.read.parquet(f"{folder}/runs")


def backfill(start: DataFrame, batch: DataFrame, root: str, until: dt.date | None = None) -> DataFrame:
    """Load all days of ``batch`` that ``root`` lacks, up to ``until`` if given; returns the log of all runs.

    ``start`` is the raw table that the first run ever finds; later backfills go on from the stored one.  Days without
    fetches give no run.
    """
    spark = batch.sparkSession
    days, log = daily_batches(batch), None
    if versions(spark, root):
        start, log = stored_runs(spark, root)
        last = log.agg(F.max("run_date")).first()[0]
        if last is not None:
            days = days.filter(F.col("run_date") > F.lit(last))
    if until is not None:
        days = days.filter(F.col("run_date") <= F.lit(until))
    rows = write_table(days.unionByName(start.select(*RAW_COLUMNS, F.lit(None).cast("date").alias("run_date"))), "daily_batches")
    runs = run_log(rows)
    publish_tables(spark, root, [
        ("raw_messages", latest_by_key(rows, MESSAGE_KEY, [F.col("run_date")], payload=list(RAW_COLUMNS[2:]))),
        ("runs", runs if log is None else log.unionByName(runs))])
    return stored_runs(spark, root)[1]
