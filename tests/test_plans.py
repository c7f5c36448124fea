"""Properties of the physical plans and of the upsert that scale depends on."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.operators import messages as msg
from postlens.operators.dedup import latest_by_key
from postlens.plans import analyses, reports, runs
from postlens.plans.defaults import AS_OF
from postlens.plans.detections import DetectionWarehouse
from postlens.plans.warehouse import MessageWarehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_message_fact_broadcasts_the_calendar_and_runs_no_python(spark, data_root):
    w = MessageWarehouse(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(w.facts)
    assert "BroadcastHashJoin" in text
    assert not any(node in text for node in PYTHON_NODES)
    assert "Window" not in text


def test_lake_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(reports.top_terms(spark, os.path.join(data_root, "sf0.001")))
    assert "StringEndsWith(file_path,.json)" in text
    assert "entities" not in text.split("ReadSchema")[2].split("\n")[0]
    assert not any(node in text for node in PYTHON_NODES)


def test_one_channel_report_filters_before_the_upsert(spark, data_root):
    text = plan_text(reports.channel_activity_daily(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(channel_name," in text and "Scan ExistingRDD" not in text


def test_upsert_is_one_grouped_aggregate(spark, data_root):
    w = MessageWarehouse(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(w.raw)
    assert "Window" not in text
    assert "SortAggregate" in text or "HashAggregate" in text


def grouped_by(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.startswith("Keys [")]


def test_monthly_terms_build_no_table_of_posts_and_terms(spark, data_root):
    keys = grouped_by(plan_text(analyses.top_terms_by_channel_month(spark, os.path.join(data_root, "sf0.001"))))
    assert keys and not any("term" in k and "message_id" in k for k in keys)


def test_term_pairs_read_the_posts_once(spark, data_root):
    text = plan_text(analyses.frequent_term_pairs(spark, os.path.join(data_root, "sf0.001"), 0.2))
    assert "channel_posts" not in text and "lake_files" not in text


def test_a_scrape_parses_the_lake_once(spark, data_root):
    w = DetectionWarehouse(spark, os.path.join(data_root, "sf0.001"))
    runs._scrape(w, AS_OF, None)
    assert "lake_files" not in plan_text(w.parsed)


rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b"]), st.integers(0, 3),
                          st.one_of(st.none(), st.integers(-1, 5)), st.one_of(st.none(), st.sampled_from(["x", "y"]))),
                min_size=1, max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows, st.randoms())
def test_latest_version_does_not_depend_on_row_order_and_repeats_change_nothing(spark, data, rnd):
    base = dt.datetime(2025, 1, 1)
    records = [(mid, ch, base + dt.timedelta(hours=h), v, t) for mid, ch, h, v, t in data]
    shuffled = records[:]
    rnd.shuffle(shuffled)
    schema = "message_id int, channel_name string, fetched_at timestamp, views int, text string"

    def latest(rs, parts):
        df = spark.createDataFrame(rs, schema).repartition(parts)
        out = latest_by_key(df, ["message_id", "channel_name"], [F.col("fetched_at"), F.col("views"), F.col("text")])
        return sorted(map(tuple, out.collect()), key=repr)

    first = latest(records, 1)
    assert latest(shuffled, 3) == first
    assert latest(records + records, 2) == first
    expected = {}
    for r in records:
        key = (r[0], r[1])
        order = tuple((0, 0) if x is None else (1, x) for x in (r[2], r[3], r[4]))
        if key not in expected or order > expected[key][0]:
            expected[key] = (order, r)
    assert sorted((v[1] for v in expected.values()), key=repr) == first
