"""The daily runs: publishing marts, the message build, the scrape and the whole day.

Each run writes its tables to fresh locations under the shared work folder
(``spark.checkpoint.dir``), so a rerun or a restart after a stop never reads
half-written output and never overwrites its own input.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import lake as lk
from postlens.operators import quality as q
from postlens.operators import warehouse as wh
from postlens.operators.messages import RAW_COLUMNS, latest_lake_rows
from postlens.plans import ingest
from postlens.plans.defaults import AS_OF, RUN_TIME, SCRAPE_BATCH_SINCE
from postlens.plans.detections import DetectionWarehouse
from postlens.plans.quality import report_for
from postlens.session import new_output_dir
from postlens.sources.lake_store import stored_records, write_lake_lines
from postlens.sources.store import save_report, write_table

MARTS = ("dim_channels", "dim_dates", "fct_messages", "fct_image_detections")


@dataclass
class Published:
    root: str
    tables: dict[str, DataFrame]


def publish(w: DetectionWarehouse, root: str | None = None, with_detections: bool = True) -> Published:
    """Register staging as a view and rewrite every mart in full under ``root``.

    The raw tables are written first and read back, so the marts are built
    from stored data rather than from the whole lineage of the load.
    """
    spark = w.spark
    root = root or new_output_dir(spark, "warehouse")
    # The lake is parsed once; the raw table, rejects and statistics read the stored result.
    w.__dict__["parsed"] = write_table(w.parsed, "lake_records", f"{root}/lake_records")
    raw = write_table(w.raw_full, "raw_messages", f"{root}/raw_messages")
    stg = wh.stg_messages(raw.select(*w.raw.columns)).select(*wh.STG_COLUMNS)
    stg.createOrReplaceTempView("stg_messages")
    tables = {"stg_messages": stg}
    channels = write_table(wh.dim_channels(stg), "marts", f"{root}/dim_channels")
    dates = write_table(wh.dim_dates(spark), "marts", f"{root}/dim_dates")
    facts = write_table(wh.fct_messages(stg, dates), "marts", f"{root}/fct_messages")
    tables.update(dim_channels=channels, dim_dates=dates, fct_messages=facts)
    if with_detections:
        raw_det = write_table(w.raw_detections, "raw_detections", f"{root}/raw_detections")
        tables["fct_image_detections"] = write_table(
            wh.fct_image_detections(raw_det, facts), "marts", f"{root}/fct_image_detections")
    return Published(root, tables)


def publish_marts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish staging as a view and the four marts as tables; row count of each."""
    published = publish(DetectionWarehouse(spark, base_dir))
    rows = []
    for name, df in published.tables.items():
        kind = "view" if name == "stg_messages" else "table"
        rows.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("object_name"), F.lit(kind).alias("kind"), "row_count"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def _save_json(spark: SparkSession, df: DataFrame, kind: str, run_time: dt.datetime) -> str:
    """Save a small report as JSON with the run time under the work folder."""
    return save_report(df, kind, run_time)


def run_daily_build(spark: SparkSession, base_dir: str, root: str | None = None,
                    fail_on_checks: bool = True) -> Published:
    """Lake and export to raw table, staging and marts, then the quality gate.

    Load statistics, rejects and the quality report are saved beside the tables, and so is
    the run's status (``run_status``: 'passed' or 'failed').  A failing check raises
    ``QualityGateError`` after all that is written, unless ``fail_on_checks`` is off.
    """
    return _build(DetectionWarehouse(spark, base_dir), root, fail_on_checks)


def _build(w: DetectionWarehouse, root: str | None, fail_on_checks: bool, with_detections: bool = True) -> Published:
    spark = w.spark
    published = publish(w, root, with_detections)
    write_table(w.parsed.filter(F.col("reason").isNotNull())
                .select("file_path", "position", "reason"), "rejects", f"{published.root}/rejects")
    ingest_stats = lk.load_stats(ingest.lake_src.lake_file_status(w.table("lake_files")), w.parsed)
    _save_json(spark, ingest_stats, "load_stats", w.run_time)
    report = report_for(published.tables)
    rows = report.collect()
    _save_json(spark, spark.createDataFrame(rows, report.schema), "quality_report", w.run_time)
    failed = sum(not r["passed"] for r in rows)
    status = spark.range(1).select(F.lit("failed" if failed else "passed").alias("status"),
                                   F.lit(failed).alias("failed_checks"),
                                   F.lit(w.run_time.isoformat()).alias("run_time"))
    write_table(status, "run_status", f"{published.root}/run_status")
    if fail_on_checks:
        q.enforce(rows)
    return published


def daily_message_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message fact that the daily build publishes, also when its checks fail.

    Schedulers call ``run_daily_build``, which ends such a run with an error.
    """
    return run_daily_build(spark, base_dir, fail_on_checks=False).tables["fct_messages"]


def scrape_export_to_lake(spark: SparkSession, base_dir: str, run_date: dt.date = AS_OF,
                          lake_root: str | None = None) -> DataFrame:
    """Merge the newest posts of each active channel into the lake; the touched partitions.

    ``lake_root`` is the lake to update; its own records are the stored ones.  By default a
    new lake is made and first filled once with the records of the data folder's lake files.
    The batch then rewrites only the day and folder partitions it touches; all
    others stay byte-identical.  Pending image downloads and the run's ingest
    statistics are saved beside it.  A rerun writes the same partitions again.
    """
    staged = _scrape(DetectionWarehouse(spark, base_dir), run_date, lake_root)[1]
    return staged.select("day", "folder", "message_id", "channel_name", "from_batch")


def _scrape(w: DetectionWarehouse, run_date: dt.date, lake_root: str | None) -> tuple[str, DataFrame]:
    """Merge, write and report one scrape; the lake's folder and the merged records."""
    spark = w.spark
    if lake_root is None:
        root = new_output_dir(spark, "lake")
        # the lake is parsed and its records are placed once; four steps read them
        w.__dict__["parsed"] = write_table(w.parsed, "lake_records")
        existing = write_table(lk.existing_lake_records(w.parsed), "stored_records")
        stored_keys = w.parsed.filter(F.col("reason").isNull()).select("message_id", "channel_name")
        write_lake_lines(existing, root, new_lake=True)
    else:
        root = lake_root
        existing = stored_records(spark, root)
        stored_keys = existing.select("message_id", "channel_name")
    # counted before the merge, which makes every post a stored one
    _save_json(spark, lk.ingest_stats(w.table("channel_posts"), stored_keys, SCRAPE_BATCH_SINCE),
               "ingest_stats", w.run_time)
    picked = lk.latest_per_channel(w.table("channel_posts"), w.table("channel_list")).select(
        "channel_name", "message_id")
    batch = ingest.export_lines(w, run_date).join(picked, ["message_id", "channel_name"], "left_semi")
    merged = lk.touched_partitions(lk.lake_merge(existing, batch), batch)
    staged = write_table(merged, "scrape_merge")
    write_lake_lines(staged, root)
    manifest = lk.media_manifest(w.table("channel_posts"), w.table("image_files").select("path"))
    write_table(manifest.filter(~F.col("stored")), "pending_images")
    return root, staged


class ScrapedWarehouse(DetectionWarehouse):
    """The warehouse of a lake right after a scrape: messages come from the lake alone, not from the export."""

    @cached_property
    def parsed(self) -> DataFrame:
        before = DetectionWarehouse(self.spark, self.base_dir, self.run_time)
        root, merged = _scrape(before, AS_OF, None)
        written = stored_records(self.spark, root).join(merged.select("day", "folder").distinct(), ["day", "folder"], "left_semi")
        return lk.lake_after_merge(written, merged, before.parsed, self.run_time)

    @cached_property
    def raw_full(self) -> DataFrame:
        return latest_lake_rows(self.parsed)

    @cached_property
    def raw(self) -> DataFrame:
        return self.raw_full.select(*RAW_COLUMNS)


def run_scraped_build(spark: SparkSession, base_dir: str, root: str | None = None, fail_on_checks: bool = True,
                      with_detections: bool = False) -> Published:
    """Scrape into the lake, load the lake as it then stands, publish the marts and check them.

    Posts of the export that the scrape did not pick are not loaded; stored records that it did not replace are.
    Statistics, rejects, status and failures are handled as in ``run_daily_build``.
    """
    return _build(ScrapedWarehouse(spark, base_dir), root, fail_on_checks, with_detections)


def scrape_to_marts_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message fact that ``run_scraped_build`` publishes, also when its checks fail."""
    return run_scraped_build(spark, base_dir, fail_on_checks=False).tables["fct_messages"]


def end_to_end_daily_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole day: scrape into the lake, build the warehouse from that lake, load the detector's files and
    run all checks.

    Returns the quality report of the published warehouse (27 rows).
    """
    published = run_scraped_build(spark, base_dir, fail_on_checks=False, with_detections=True)
    return write_table(report_for(published.tables), "quality_report", f"{published.root}/quality_report")
