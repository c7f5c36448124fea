"""Edge cases of the report, warehouse and ingestion rules on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postlens.functions.keys import surrogate_key
from postlens.functions.slugs import channel_folder
from postlens.functions.times import parse_iso_timestamp
from postlens.operators import analyses as an
from postlens.operators import detections as det
from postlens.operators import images as img
from postlens.operators import lake as lk
from postlens.operators import messages as msg
from postlens.operators import quality as q
from postlens.operators import reports as rp
from postlens.operators import warehouse as wh
from postlens.sources.lake import lake_file_status, lake_scan

FACT_SCHEMA = ("message_id bigint, channel_name string, channel_key string, date_key int, "
               "message_timestamp timestamp, message_text string, message_length int, views int, "
               "forwards int, has_media boolean, has_image boolean, image_path string")


def facts(spark, rows):
    """Fact rows from (id, channel, text, views, forwards, date) tuples."""
    out = []
    for mid, chan, text, views, fwd, day in rows:
        ts = dt.datetime.combine(day, dt.time(12))
        out.append((mid, chan, None, day.year * 10000 + day.month * 100 + day.day, ts, text, len(text),
                    views, fwd, False, False, None))
    df = spark.createDataFrame(out, FACT_SCHEMA)
    return df.withColumn("channel_key", surrogate_key("channel_name"))


D = dt.date(2024, 5, 1)


def test_repeated_term_counts_one_mention_and_views_per_occurrence(spark):
    top = rp.top_terms(facts(spark, [(1, "c", "abc abc", 10, 1, D)])).collect()
    assert [(r.term, r.mention_count, r.total_views, r.total_forwards) for r in top] == [("abc", 1, 20, 2)]


def test_same_id_in_two_channels_is_one_mention_and_fails_id_uniqueness(spark):
    f = facts(spark, [(1, "a", "abc", 5, 0, D), (1, "b", "abc", 7, 0, D)])
    (row,) = rp.top_terms(f).collect()
    assert (row.mention_count, row.total_views, row.channels) == (1, 12, ["a", "b"])
    assert f.count() == 2
    assert q.repeated_values(f, ["message_id"]).collect()[0].occurrences == 2


def test_only_single_spaces_split_and_digit_terms_are_dropped(spark):
    f = facts(spark, [(1, "c", "ab  123 12a Abc,", 1, 0, D), (2, "c", "123\n", 1, 0, D)])
    terms = sorted(r.term for r in rp.top_terms(f, limit=100).collect())
    assert terms == ["123\n", "12a", "abc,"]
    assert rp.term_count(f).first().total_found == 3


def test_ties_are_broken_alphabetically(spark):
    f = facts(spark, [(1, "c", "zeta alpha", 1, 0, D)])
    assert [r.term for r in rp.top_terms(f).collect()] == ["alpha", "zeta"]


def test_mentions_are_counted_per_message_id_whatever_the_channel(spark):
    f = facts(spark, [(1, "a", "abc abc def", 5, 0, D), (1, "b", "Abc ghi", 7, 0, D), (2, "a", "abc", 1, 0, D), (3, "a", "  ", 1, 0, D)])
    counts = {r.term: r.mention_count for r in rp.term_mention_counts(f).collect()}
    assert counts == {"abc": 2, "def": 1, "ghi": 1} == {r.term: r.mention_count for r in rp.term_totals(f).collect()}


def test_activity_range_includes_both_ends(spark):
    as_of = dt.date(2025, 7, 1)
    days = [as_of, as_of - dt.timedelta(days=30), as_of - dt.timedelta(days=31)]
    f = facts(spark, [(i, "c", "x", 1, 0, d) for i, d in enumerate(days)])
    key = f.first().channel_key
    assert rp.channel_activity_total(f, key, as_of, 30).first().total_messages == 2
    daily = rp.channel_activity_daily(f, key, as_of, 30).collect()
    weekly = rp.channel_activity_weekly(f, key, as_of, 30).collect()
    assert sum(r.message_count for r in daily) == sum(r.message_count for r in weekly) == 2
    assert weekly[0].period == "2025-05-26"


def test_activity_parameters_are_validated(spark):
    f = facts(spark, [(1, "c", "x", 1, 0, D)])
    with pytest.raises(ValueError):
        rp.channel_activity_daily(f, "k", D, 0)
    with pytest.raises(ValueError):
        rp.top_terms(f, limit=101)


def test_unknown_channel_is_a_lookup_error(spark):
    channels = spark.createDataFrame([("k", "Zebra Meds")], "channel_key string, channel_name string")
    assert rp.require_channel_key(channels, "Zebra Meds") == "k"
    for name in ("zebra meds", "Zebra Meds "):
        with pytest.raises(LookupError):
            rp.require_channel_key(channels, name)


def test_search_wildcards_and_escapes(spark):
    f = facts(spark, [(1, "c", "ABC", 1, 0, D), (2, "c", "a%c", 1, 0, D), (3, "c", "", 1, 0, D)])
    assert rp.search_count(f, "a_c").first().total_count == 2
    assert rp.search_count(f, "a\\%c").first().total_count == 1
    assert rp.search_count(f, "%").first().total_count == 3
    assert rp.search_count(f, "_").first().total_count == 2
    with pytest.raises(ValueError):
        rp.search_count(f, "")


def test_search_keeps_first_500_code_points_newest_first(spark):
    long_text = "vitamin " + "é" * 600
    f = facts(spark, [(1, "c", long_text, 1, 0, D), (2, "c", "vitamin", 1, 0, D + dt.timedelta(days=1))])
    rows = rp.search_messages(f, "VITAMIN").collect()
    assert [r.message_id for r in rows] == [2, 1]
    assert len(rows[1].message_text) == 500


def test_calendar_uses_iso_weeks_and_monday_first(spark):
    dates = {r.full_date: r for r in wh.dim_dates(spark).collect()}
    assert len(dates) == 4018
    first = dates[dt.date(2021, 1, 1)]
    assert (first.year, first.week) == (2021, 53)
    sunday = dates[dt.date(2024, 1, 7)]
    assert (sunday.day_of_week, sunday.is_weekend, sunday.day_name) == (7, True, "Sunday")


def test_null_key_part_keeps_its_separator(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    row = df.select(surrogate_key("x", "y", "z").alias("k3"), surrogate_key("x", "z").alias("k2")).first()
    assert row.k3 != row.k2


def test_iso_parsing_converts_offsets_and_rejects_junk(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00-03:00",), ("junk",), ("2024",), ("2024-01-01",)], "s string")
    got = [r.t for r in df.select(parse_iso_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 2, 30), None, None, dt.datetime(2024, 1, 1)]


def test_folder_names(spark):
    names = [" Lotus Skin Lab ", "Derma/Care Outlet", "Derma_Care Outlet", "Zebra Meds", "ZEBRA MEDS"]
    df = spark.createDataFrame([(n,) for n in names], "channel_name string")
    slugs = {r.channel_name: r.folder for r in df.select("channel_name", channel_folder(F.col("channel_name")).alias("folder")).collect()}
    assert slugs[" Lotus Skin Lab "] == "Lotus Skin Lab"
    assert slugs["Derma/Care Outlet"] == slugs["Derma_Care Outlet"] == "Derma_Care Outlet"
    collisions = lk.slug_collisions(df.select("channel_name", channel_folder(F.col("channel_name")).alias("folder"))).collect()
    assert [(r.folder, r.name_count) for r in collisions] == [("Derma_Care Outlet", 2)]


def lake(spark, files):
    rows = [(path, body, dt.datetime(2025, 1, 1, i)) for i, (path, body) in enumerate(files)]
    return spark.createDataFrame(rows, "file_path string, body string, written_at timestamp")


def test_bad_lake_files_are_skipped_and_bad_records_rejected(spark):
    # Made up for the test: a truncated file, an object instead of an array and bad records.
    good = json.dumps([{"message_id": 1, "channel_name": "c", "message_date": "2024-01-01T23:30:00-03:00"},
                       {"message_id": None, "channel_name": "c"},
                       {"message_id": 2, "channel_name": "x" * 256},
                       {"message_id": "3", "channel_name": "c", "views": "1.2K"},
                       {"message_id": "4", "channel_name": "c", "views": "12", "message_date": "junk-date"}])
    files = lake(spark, [("raw/messages/s1/2024-01-01/c.json", good),
                         ("raw/messages/s1/2024-01-02/c.json", good[:40]),
                         ("raw/messages/s1/2024-01-03/c.json", '{"messages": []}'),
                         ("raw/messages/s1/2024-01-04/c.json", "[]"),
                         ("raw/messages/s1/2024-01-05/c.json.tmp", good)])
    status = lake_file_status(files)
    assert status.count() == 4
    assert status.filter(F.col("elements").isNull()).count() == 2
    parsed = {r.position: r for r in msg.parse_lake_records(lake_scan(files)).collect()}
    assert [parsed[i].reason for i in range(5)] == [None, "null_key", "bad_channel", "bad_number", None]
    assert parsed[0].message_date == dt.datetime(2024, 1, 2, 2, 30)
    assert parsed[4].message_id == 4 and parsed[4].views == 12 and parsed[4].message_date is None
    assert parsed[4].has_media is False and parsed[4].message_text == ""
    stats = lk.load_stats(status, msg.parse_lake_records(lake_scan(files))).first()
    assert (stats.files_processed, stats.bad_files, stats.messages_loaded, stats.rejected) == (4, 2, 2, 3)


POST_SCHEMA = ("id bigint, channel_name string, date timestamp, text string, views int, forwards int, "
               "media_kind string, mime_type string, entities array<string>, fetched_at timestamp")


def test_upsert_replaces_every_column_and_repeats_change_nothing(spark):
    files = lake(spark, [("raw/messages/s1/2024-01-01/c.json",
                          json.dumps([{"message_id": 1, "channel_name": "c", "message_date": "2024-01-01",
                                       "views": 5, "message_text": "old"}]))])
    current = msg.current_from_lake(msg.parse_lake_records(lake_scan(files)))
    t = dt.datetime(2024, 2, 1)
    posts = spark.createDataFrame([(1, "c", dt.datetime(2024, 1, 1), "new", None, 1, None, None, None, t),
                                   (1, "c", dt.datetime(2024, 1, 1), "new", None, 1, None, None, None, t),
                                   (2, "c", None, None, 3, 0, "photo", None, None, t)], POST_SCHEMA)
    batch = msg.typed_batch(msg.normalize_posts(posts), dt.datetime(2025, 7, 1))
    raw = msg.upsert_messages(current, batch)
    rows = {r.message_id: r for r in raw.collect()}
    assert rows[1].views is None and rows[1].message_text == "new"
    stg = {r.message_id: r for r in wh.stg_messages(raw).collect()}
    assert stg[1].views == 0 and 2 not in stg
    again = msg.upsert_messages(raw.withColumn("file_path", F.lit("x")).withColumn("written_at", F.col("loaded_at"))
                                .withColumn("position", F.lit(0)), batch)
    assert sorted(map(tuple, again.drop("raw_data").collect())) == sorted(map(tuple, raw.drop("raw_data").collect()))


def test_blank_image_path_is_no_image(spark):
    raw = spark.createDataFrame([(1, "c", dt.datetime(2024, 1, 1), "t", 1, 1, True, "   ", None)],
                                "message_id bigint, channel_name string, message_date timestamp, message_text string, "
                                "views int, forwards int, has_media boolean, image_path string, loaded_at timestamp")
    assert wh.stg_messages(raw).first().has_image is False


def test_out_of_calendar_posts_count_in_channel_but_not_in_fact(spark):
    raw = spark.createDataFrame([(1, "c", dt.datetime(2019, 12, 31), "t", 1, 1, False, None, None),
                                 (2, "c", dt.datetime(2024, 1, 1), "t", -1, 1, False, None, None),
                                 (3, "c", dt.datetime(2025, 7, 1, 0, 0, 1), "t", 1, 1, False, None, None)],
                                "message_id bigint, channel_name string, message_date timestamp, message_text string, "
                                "views int, forwards int, has_media boolean, image_path string, loaded_at timestamp")
    stg = wh.stg_messages(raw)
    assert wh.dim_channels(stg).first().total_messages == 3
    assert sorted(r.message_id for r in wh.fct_messages(stg, wh.dim_dates(spark)).collect()) == [2, 3]
    assert [r.message_id for r in q.check_no_future_messages(stg, dt.datetime(2025, 7, 1)).collect()] == [3]
    assert [r.message_id for r in q.check_no_negative_views(stg).collect()] == [2]


BOX = "struct<class_id:int,class_name:string,confidence:double,bbox:array<double>>"


def test_image_categories_and_scores(spark):
    def box(c, conf=0.9):
        return (c, f"class_{c}", conf, [0.0, 0.0, 1.0, 1.0])
    t = dt.datetime(2025, 1, 1)
    rows = [("p1", "m", t, [box(0), box(39)]), ("p2", "m", t, [box(41)]), ("p3", "m", t, [box(0), box(40)]),
            ("p4", "m", t, [box(42, 0.3), box(0, 0.2)]), ("p5", "m", t, []), ("p6", "m", t, None)]
    boxes = spark.createDataFrame(rows, f"image_path string, model_name string, run_at timestamp, boxes array<{BOX}>")
    got = {r.image_path: (r.image_category, r.score) for r in img.image_classify(boxes).collect()}
    assert got == {"p1": ("promotional", 0.9), "p2": ("product_display", 0.9), "p3": ("lifestyle", 0.9),
                   "p4": ("other", 0.3), "p5": ("other", 0.0), "p6": ("other", 0.0)}
    keys = spark.createDataFrame([("p5", "f", 5), ("p1", "f", 1)], "path string, folder string, message_id bigint")
    summary = {r.image_path: r for r in img.image_summary(keys, boxes).collect()}
    assert (summary["p5"].detected_class, summary["p5"].confidence_score, summary["p5"].num_detections) == ("none", 0.0, 0)
    assert summary["p1"].detected_class == "class_0" and summary["p1"].num_detections == 2


def test_image_path_keys(spark):
    paths = ["/srv/data/raw/images/Shop A/12.jpg", "D:\\x\\images\\Shop B\\7.JPG", "/a/images/S/9.thumb.jpg",
             "/a/images/S", "/a/img/S/3.jpg", "/a/images/S/4.jpg/images/T/5.jpg"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = {r.path: (r.folder, r.message_id) for r in img.image_path_keys(df).collect()}
    assert got == {paths[0]: ("Shop A", 12), paths[1]: ("Shop B", 7), paths[5]: ("S", 4)}


def test_detection_rows_are_cleaned_and_scores_rounded_exactly(spark):
    rows = [("f1", 1, " 5 ", " c ", "p", "k", "0.69995", "promotional", "3"),
            ("f1", 2, "0", "c", "p", "k", "0.5", "other", "1"),
            ("f1", 3, "x", "c", "p", "k", "0.5", "other", "1"),
            ("f1", 4, "6", "c", "", "k", "x", "other", "3.0"),
            ("f1", 5, "7", "c", "p", "k", "12.5", "other", "many"),
            ("f2", 1, "5", "c", "p2", "k", "0.25", "lifestyle", "2")]
    df = spark.createDataFrame(rows, "source_file string, line_no int, message_id string, channel_name string, "
                                     "image_path string, detected_class string, confidence_score string, "
                                     "image_category string, num_detections string")
    read = {r.line_no + (100 if r.source_file == "f2" else 0): r for r in det.detections_csv_read(df).collect()}
    assert sorted(read) == [1, 4, 5, 101]
    assert read[4].confidence_score is None and read[4].image_path is None and read[4].num_detections is None
    raw = {r.message_id: r for r in det.detections_upsert(det.detections_csv_read(df), dt.datetime(2025, 7, 1)).collect()}
    assert raw[5].image_path == "p2"
    assert raw[7].confidence_score is None
    only_first = det.detections_upsert(det.detections_csv_read(df.filter("source_file = 'f1'")), dt.datetime(2025, 7, 1))
    assert str({r.message_id: r for r in only_first.collect()}[5].confidence_score) == "0.7000"


def test_visual_report_of_nothing_is_zeros_and_empty(spark):
    empty = spark.createDataFrame([], "message_id bigint, channel_key string, date_key int, detected_class string, "
                                      "confidence_score decimal(5,4), image_category string, num_detections int, "
                                      "views int, forwards int, image_path string, has_image boolean")
    row = rp.visual_report(empty).first()
    assert (row.total_images, row.total_detections, row.avg_detections_per_image) == (0, 0, 0.0)
    assert row.image_categories == {} and row.top_detected_classes == [] and row.engagement_by_category == {}


def test_latest_per_channel_respects_each_limit(spark):
    t = dt.datetime(2025, 1, 1)
    posts = spark.createDataFrame([(i, c, t, "x", 1, 1, None, None, None, t) for c in ("a", "b", "z")
                                   for i in range(1, 6)] + [(5, "a", t, "x", 1, 1, None, None, None, t)], POST_SCHEMA)
    listed = spark.createDataFrame([("a", True, 2, t), ("b", True, None, t), ("z", False, 1, t)],
                                   "channel_name string, is_active boolean, post_limit int, added_at timestamp")
    got = sorted((r.channel_name, r.message_id, r.rank) for r in lk.latest_per_channel(posts, listed).collect())
    assert got == sorted([("a", 5, 1), ("a", 4, 2)] + [("b", 6 - k, k) for k in range(1, 6)])


def test_lake_files_with_repeated_keys_load_and_text_after_an_array_is_bad(spark):
    # made-up lake files
    files = lake(spark, [("raw/messages/s1/2024-01-01/a.json", '[{"message_id": 1, "message_id": 2, "channel_name": "c"}, {"message_id": 3}]'),
                         ("raw/messages/s1/2024-01-01/b.json", '[{"message_id": 4}] junk [2]'),
                         ("raw/messages/s1/2024-01-01/d.json", '[{"message_id": 5}], [2]'),
                         ("e.json", "[]")])
    rows = {(r.file_path[-6:], r.position): r.record for r in lake_scan(files).collect()}
    assert set(rows) == {("a.json", 0), ("a.json", 1)}
    assert '"message_id":2' in rows["a.json", 0]


def test_a_long_chain_of_copied_posts_is_one_group(spark):
    from postlens.operators.patterns import copied_post_groups
    texts = [(f"c{i:03d}", f"made-up text number {i + k} that is long enough to count as a copy") for i in range(80) for k in (0, 1)]
    groups = copied_post_groups(spark.createDataFrame(texts, "channel_name string, message_text string")).collect()
    assert len(groups) == 80 and {(r.group_id, r.group_size) for r in groups} == {("c000", 80)}


def test_csv_fields_keep_their_outer_spaces(spark, scratch):
    from postlens.sources.detection_csv import CSV_SCHEMA, read_detection_csv, write_detection_csv
    row = ("1", " a ", "p", "none", "0.5", "other", " 2")
    write_detection_csv(spark.createDataFrame([row], CSV_SCHEMA), scratch + "/csv")
    assert [tuple(r)[2:] for r in read_detection_csv(spark, scratch + "/csv").collect()] == [row]
