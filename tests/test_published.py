"""Versioned marts, the fact stored by day, searches in batch, past requests and level shifts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from postlens.plans import analyses, detections, published, reports
from postlens.plans.warehouse import DetectionWarehouse
from postlens.sources.lake import lake_scan
from postlens.sources.versions import publish_tables, version_folder, versions
from test_plans import plan_text


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_only_json_counts_as_a_lake_file_and_elements_stay_as_they_are(spark):
    """Made-up files: spellings that are no JSON, and elements of every kind."""
    bad = ["[{'message_id': 1}]", "[NaN]", "[Infinity]", "[1,]", "[01]", '{"a":[1]}', '[{"a":1}', ""]
    good = '["5", null, "{\\"message_id\\": 9}", 5, 12345678901234567890.123456789, true, [1], {"a": null}]'
    files = spark.createDataFrame([(f"{i}.json", b) for i, b in enumerate([*bad, good])], "file_path string, body string")
    found = lake_scan(files.withColumn("written_at", F.current_timestamp())).orderBy("position").collect()
    assert [r.record for r in found] == ['"5"', "null", '"{\\"message_id\\": 9}"', "5", "12345678901234567890.123456789", "true", "[1]", '{"a":null}']
    assert {r.file_path for r in found} == {f"{len(bad)}.json"}


def test_readers_keep_their_version_until_the_next_is_done(spark, scratch):
    numbers = lambda n: [("numbers", spark.range(n))]
    read = lambda version=None: spark.read.parquet(version_folder(spark, scratch, version) + "/numbers").count()
    assert publish_tables(spark, scratch, numbers(3)) == 1

    def half():  # the second table fails after the first is written
        yield "numbers", spark.range(9)
        assert read() == 3
        raise RuntimeError("stopped")
    with pytest.raises(RuntimeError):
        publish_tables(spark, scratch, half())
    assert read() == 3
    assert publish_tables(spark, scratch, numbers(5)) == 3 and versions(spark, scratch) == [1, 3]
    assert (read(), read(1)) == (5, 3)
    with pytest.raises(LookupError):
        read(2)


def test_reports_over_published_marts_equal_those_over_the_lake_and_never_read_it(spark, small, scratch):
    published.publish_marts_as_version(DetectionWarehouse(spark, small), scratch)
    jobs = (reports.top_terms, reports.term_count, reports.channel_activity_daily, reports.channel_activity_total, reports.search_messages,
            analyses.monthly_volume, analyses.channel_engagement, detections.visual_totals, detections.engagement_by_category,
            detections.channel_visual_profile)
    for job in jobs:
        stored = job(spark, scratch)
        assert "lake_files" not in plan_text(stored) and "channel_posts" not in plan_text(stored)
        assert sorted(stored.collect(), key=str) == sorted(job(spark, small).collect(), key=str), job.__name__
    with pytest.raises(LookupError):
        reports.channel_activity_daily(spark, scratch, "no such channel")
    with pytest.raises(LookupError):
        analyses.opened(spark, scratch).stg
