"""Every quality check passes on clean tables and finds a planted fault."""

from __future__ import annotations

import datetime as dt

import pytest

from postlens.operators import quality as q
from postlens.plans.quality import NOT_NULL, RELATIONSHIPS, UNIQUE

STG = ("message_id bigint, channel_name string, message_date timestamp, views int")
CHANNELS = "channel_key string, channel_name string"
DATES = "date_key int, full_date date"
FACTS = "message_id bigint, channel_key string, date_key int, views int, forwards int"
DETS = "message_id bigint, channel_key string, date_key int"
AS_OF = dt.datetime(2025, 7, 1)


def objects(spark, stg, channels, dates, facts, dets):
    return {"stg_messages": spark.createDataFrame(stg, STG), "dim_channels": spark.createDataFrame(channels, CHANNELS),
            "dim_dates": spark.createDataFrame(dates, DATES), "fct_messages": spark.createDataFrame(facts, FACTS),
            "fct_image_detections": spark.createDataFrame(dets, DETS)}


CLEAN = dict(stg=[(1, "a", dt.datetime(2025, 1, 1), 5)], channels=[("k", "a")],
             dates=[(20250101, dt.date(2025, 1, 1))], facts=[(1, "k", 20250101, 5, 0)], dets=[(1, "k", 20250101)])


def failures(spark, **changes):
    tables = {**CLEAN, **changes}
    report = q.quality_report(objects(spark, **tables), NOT_NULL, UNIQUE, RELATIONSHIPS, AS_OF).collect()
    assert len(report) == 27
    return {(r.check_type, r.object_name, r.column_name): r.failures for r in report if r.failures}


def test_clean_tables_pass(spark):
    assert failures(spark) == {}


@pytest.mark.parametrize("changes, expected", [
    (dict(stg=[(1, None, dt.datetime(2025, 1, 1), 5)]), ("not_null", "stg_messages", "channel_name")),
    (dict(facts=[(1, "k", 20250101, None, 0)]), ("not_null", "fct_messages", "views")),
    (dict(channels=[("k", "a"), ("k", "b")]), ("unique", "dim_channels", "channel_key")),
    (dict(facts=[(1, "k", 20250101, 5, 0), (1, "k2", 20250101, 5, 0)]), ("unique", "fct_messages", "message_id")),
    (dict(dets=[(2, "k", 20250101)]), ("relationships", "fct_image_detections", "message_id")),
    (dict(facts=[(1, "k", 20990101, 5, 0)]), ("relationships", "fct_messages", "date_key")),
    (dict(stg=[(1, "a", dt.datetime(2025, 7, 1, 0, 0, 1), 5)]), ("no_future_messages", "stg_messages", "message_date")),
    (dict(stg=[(1, "a", dt.datetime(2025, 1, 1), -1)]), ("no_negative_views", "stg_messages", "views")),
])
def test_each_planted_fault_is_found(spark, changes, expected):
    assert expected in failures(spark, **changes)


def test_gate_fails_the_build(spark):
    report = q.quality_report(objects(spark, **{**CLEAN, "stg": [(1, "a", dt.datetime(2025, 1, 1), -1)]}),
                              NOT_NULL, UNIQUE, RELATIONSHIPS, AS_OF).collect()
    with pytest.raises(q.QualityGateError):
        q.enforce(report)
    q.enforce(q.quality_report(objects(spark, **CLEAN), NOT_NULL, UNIQUE, RELATIONSHIPS, AS_OF).collect())
