"""Jobs checked against brute-force versions, exact round trips and their error bounds."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators import approx as ap
from postlens.operators import images as img
from postlens.operators import lake as lk
from postlens.operators import patterns as pt
from postlens.operators import reports as rp
from postlens.plans import ingest, streams
from postlens.plans.warehouse import MessageWarehouse
from postlens.session import work_root
from postlens.sources.detection_csv import read_detection_csv, write_detection_csv
from postlens.sources.lake_store import read_lake_lines, write_lake_lines
from postlens.streaming import messages as s_msg
from postlens.streaming.common import POSTS_SCHEMA, parquet_stream


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _split_posts(spark, small, folder, parts=4):
    """Write the export as several files, the newest fetches first, to arrive out of order."""
    posts = spark.read.parquet(f"{small}/channel_posts.parquet")
    ranked = posts.withColumn("part", F.pmod(F.xxhash64("id", "fetched_at"), F.lit(parts)))
    for p in range(parts):
        chunk = ranked.filter(F.col("part") == p).drop("part").orderBy(F.col("fetched_at").desc())
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/in/part={p}")
    return posts


def test_stream_upsert_equals_batch_latest_and_survives_restart(spark, small, scratch):
    _split_posts(spark, small, scratch)
    source = f"{scratch}/in/*"
    out, ckpt = f"{scratch}/changes", f"{scratch}/ckpt"
    s_msg.stream_message_upsert(parquet_stream(spark, source, POSTS_SCHEMA), out, ckpt)
    first = sorted(map(tuple, s_msg.upserted_table(spark, out).collect()))
    s_msg.stream_message_upsert(parquet_stream(spark, source, POSTS_SCHEMA), out, ckpt)
    again = sorted(map(tuple, s_msg.upserted_table(spark, out).collect()))
    batch = MessageWarehouse(spark, small).normalized
    expected = lk.latest_records(batch).select(
        "message_id", "channel_name", F.col("post_date").alias("message_date"), "message_text", "views",
        "forwards", "has_media", "image_path")
    assert first == again == sorted(map(tuple, expected.collect()))


def test_stream_daily_counts_correct_late_copies(spark, small, scratch):
    _split_posts(spark, small, scratch)
    out, ckpt = f"{scratch}/deltas", f"{scratch}/ckpt"
    s_msg.stream_channel_daily_counts(parquet_stream(spark, f"{scratch}/in/*", POSTS_SCHEMA), out, ckpt)
    got = sorted(map(tuple, s_msg.daily_counts_table(spark, out).collect()))
    latest = lk.latest_records(MessageWarehouse(spark, small).normalized).filter(F.col("post_date").isNotNull())
    expected = (latest.groupBy("channel_name", F.to_date("post_date").alias("day"))
                .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.coalesce("views", F.lit(0))).alias("views")))
    assert got == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("job, kind", [(s_msg.stream_channel_daily_counts_job, "stream_daily_counts"),
                                       (s_msg.stream_message_upsert_job, "stream_raw_messages")])
def test_catching_up_takes_as_many_batches_as_the_data_needs_not_as_it_has_files(spark, small, scratch, job, kind):
    _split_posts(spark, small, scratch)
    folder = f"{work_root(spark)}/{kind}".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert job(spark, f"{scratch}/in/*").count()
    (made,) = set(os.listdir(folder)) - before
    assert [n for n in os.listdir(f"{folder}/{made}/checkpoint/commits") if n.isdigit()] == ["0"]


def test_stream_lake_ingest_equals_batch_parse(spark, small):
    got = sorted(map(tuple, streams.stream_lake_file_ingest(spark, small).collect()))
    assert got == sorted(map(tuple, ingest.messages_parse(spark, small).collect()))


def test_detector_runs_on_executors_and_failed_images_give_no_boxes(spark):
    # Made up for the test: a JPEG header, an empty file and bytes that are no image.
    images = spark.createDataFrame([("a.jpg", bytearray(b"\xff\xd8\xff\xe0rest")), ("b.jpg", bytearray(b"")),
                                    ("c.png", bytearray(b"not an image")), ("d.png", bytearray(b"\x89PNG\r\n\x1a\nboom"))],
                                   "path string, content binary")

    def factory():
        def model(content):
            if b"boom" in content:
                raise ValueError("decoder failure")
            return [{"class_id": 0, "class_name": "person", "confidence": 0.9, "bbox": [0.0, 0.0, 2.0, 2.0]},
                    {"class_id": 41, "class_name": "cup", "confidence": 0.1, "bbox": [1.0, 1.0, 2.0, 2.0]}]
        return model

    got = {r.path: r.boxes for r in img.detect_objects(images, factory).collect()}
    assert [b.class_name for b in got["a.jpg"]] == ["person"]
    assert got["b.jpg"] == [] and got["c.png"] == [] and got["d.png"] == []


def test_detection_csv_round_trip_keeps_awkward_fields(spark, scratch):
    # Made up for the test: fields holding commas, quotes and newlines.
    rows = [("1", "a,b", 'p "q"', "none", "0.0", "other", "0"), ("2", "line\nbreak", "x", "cup", "0.5", "other", "1")]
    df = spark.createDataFrame(rows, "message_id string, channel_name string, image_path string, detected_class string, "
                                     "confidence_score string, image_category string, num_detections string")
    write_detection_csv(df, f"{scratch}/csv")
    back = read_detection_csv(spark, f"{scratch}/csv").drop("source_file", "line_no")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    write_detection_csv(df.limit(0), f"{scratch}/empty")
    assert read_detection_csv(spark, f"{scratch}/empty").count() == 0
    assert read_detection_csv(spark, f"{scratch}/missing").count() == 0


def test_lake_write_round_trip_and_rerun_changes_nothing(spark, small, scratch):
    root = f"{scratch}/lake"
    first = sorted(map(tuple, ingest.lake_write(spark, small, lake_root=root).collect()))
    files_before = sorted(os.listdir(root))
    again = sorted(map(tuple, ingest.lake_write(spark, small, lake_root=root).collect()))
    assert first == again and sorted(os.listdir(root)) == files_before
    keys = [(r[2], r[3]) for r in first]
    assert len(keys) == len(set(keys))


def test_merge_rewrites_only_touched_partitions(spark, scratch):
    root = f"{scratch}/lake"
    old = spark.createDataFrame([("2024-01-01", "a", 1, "a", '{"message_id": 1}'),
                                 ("2024-01-02", "a", 2, "a", '{"message_id": 2}')],
                                "day string, folder string, message_id bigint, channel_name string, line string")
    write_lake_lines(old, root)
    untouched = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{root}/day=2024-01-02") for f in fs
                          if f.endswith(".txt"))).read()
    batch = spark.createDataFrame([("2024-01-01", "a", 1, "a", '{"message_id": 1, "v": 2}'),
                                   ("2024-01-01", "a", 3, "a", '{"message_id": 3}')],
                                  "day string, folder string, message_id bigint, channel_name string, line string")
    merged = lk.touched_partitions(lk.lake_merge(old, batch), batch)
    write_lake_lines(merged.drop("from_batch"), root)
    lines = sorted(r.value for r in read_lake_lines(spark, root).collect())
    assert lines == ['{"message_id": 1, "v": 2}', '{"message_id": 2}', '{"message_id": 3}']
    after = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(f"{root}/day=2024-01-02") for f in fs
                      if f.endswith(".txt"))).read()
    assert after == untouched


def test_copied_post_groups_equal_brute_force_components(spark, small):
    stg = MessageWarehouse(spark, small).stg
    got = {r.channel_name: (r.group_id, r.group_size) for r in pt.copied_post_groups(stg).collect()}
    texts = defaultdict(set)
    for r in stg.select("message_text", "channel_name").collect():
        if len(r.message_text.strip(" ")) >= 40:
            texts[r.message_text].add(r.channel_name)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for chans in texts.values():
        chans = sorted(chans)
        for c in chans[1:]:
            parent[find(c)] = find(chans[0])
    groups = defaultdict(set)
    for c in list(parent):
        groups[find(c)].add(c)
    expected = {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    assert got == expected


def test_approximate_terms_stay_within_their_bounds(spark, small):
    facts = MessageWarehouse(spark, small).facts_named
    exact = {r.term: r.mention_count for r in rp.term_totals(facts).collect()}
    n_pairs = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    approx = ap.approx_top_terms(facts).collect()
    assert len(approx) == 10
    returned = {r.term for r in approx}
    for term, count in exact.items():
        if count > c10 + 0.01 * n_pairs:
            assert term in returned
    for r in approx:
        assert exact[r.term] >= c10 - 0.01 * n_pairs
        assert abs(r.est_mentions - exact[r.term]) <= 0.01 * n_pairs
    estimate = ap.approx_term_count(facts).first().est_total_found
    assert abs(estimate - len(exact)) <= 0.05 * len(exact)


def test_view_quantiles_are_actual_values_near_the_exact_rank(spark, small):
    facts = MessageWarehouse(spark, small).facts_named
    by_channel = defaultdict(list)
    for r in facts.select("channel_name", "views").collect():
        by_channel[r.channel_name].append(r.views)
    import math
    for r in ap.approx_channel_view_quantiles(facts).collect():
        values = sorted(by_channel[r.channel_name])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_results_do_not_depend_on_partitioning(spark, small):
    facts = MessageWarehouse(spark, small).facts_named
    base = sorted(map(tuple, rp.top_terms(facts, limit=50).collect()))
    spread = sorted(map(tuple, rp.top_terms(facts.repartition(7, "channel_name"), limit=50).collect()))
    assert base == spread


def test_lake_scan_equals_a_strict_json_parse(spark, data_root):
    import json
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        expected = Counter()
        for r in spark.read.parquet(f"{base}/lake_files.parquet").collect():
            if not r.file_path.endswith(".json"):
                continue
            try:
                value = json.loads(r.body)
            except ValueError:
                continue
            if isinstance(value, list):
                for i, element in enumerate(value):
                    expected[(r.file_path, i, json.dumps(element, sort_keys=True))] += 1
        got = Counter((r.file_path, r.position, json.dumps(json.loads(r.record), sort_keys=True))
                      for r in ingest.lake_scan(spark, base).collect())
        assert got == expected


def test_file_readers_list_real_folders(spark, scratch):
    import json
    from postlens.sources.images import image_scan, read_image_files
    from postlens.sources.lake import lake_scan, read_lake_text
    day = os.path.join(scratch, "lake", "scrape_1", "2024-01-01")
    os.makedirs(day)
    with open(os.path.join(day, "Shop.json"), "w", encoding="utf-8") as fh:
        json.dump([{"message_id": 1, "channel_name": "Shop", "message_text": "ቅናሽ"}], fh, ensure_ascii=False)
    # Made up for the test: a truncated lake file.
    with open(os.path.join(day, "Other.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"message_id": 2')
    files = read_lake_text(spark, os.path.join(scratch, "lake"))
    scanned = sorted((os.path.basename(r.file_path), r.position, r.record) for r in lake_scan(files).collect())
    assert scanned == [("Shop.json", 0, '{"channel_name":"Shop","message_id":1,"message_text":"ቅናሽ"}')]
    folder = os.path.join(scratch, "images", "data", "raw", "images", "Shop")
    os.makedirs(folder)
    for name, data in (("1.jpg", b"\xff\xd8\xff\xe0"), ("2.PNG", b"\x89PNG\r\n\x1a\n"), ("notes.txt", b"x")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    listed = image_scan(read_image_files(spark, os.path.join(scratch, "images")))
    assert sorted(os.path.basename(r.path) for r in listed.collect()) == ["1.jpg", "2.PNG"]
    assert read_image_files(spark, os.path.join(scratch, "missing")).count() == 0


def test_end_to_end_run_checks_the_lake_it_scraped(spark, small):
    from postlens.plans import runs
    report = {(r.check_type, r.object_name, r.column_name): r.failures
              for r in runs.end_to_end_daily_run(spark, small).collect()}
    assert len(report) == 27
    facts = runs.scrape_to_marts_run(spark, small)
    repeated = facts.groupBy("message_id").count().filter("count > 1").count()
    assert report["unique", "fct_messages", "message_id"] == repeated


def test_failing_checks_fail_the_daily_build_and_leave_its_tables(spark, small, scratch):
    from postlens.operators.quality import QualityGateError
    from postlens.plans import runs
    with pytest.raises(QualityGateError):
        runs.run_daily_build(spark, small, root=f"{scratch}/warehouse")
    status = spark.read.parquet(f"{scratch}/warehouse/run_status").first()
    assert status.status == "failed" and status.failed_checks > 0
    assert spark.read.parquet(f"{scratch}/warehouse/fct_messages").count() > 0


def test_scrape_keeps_what_its_lake_already_holds(spark, small, scratch):
    from postlens.plans import runs
    root = f"{scratch}/lake"
    first = {tuple(r) for r in runs.scrape_export_to_lake(spark, small, lake_root=root).collect()}
    day, folder = min(first)[:2]
    # Made up for the test: a record that only this lake holds, in a folder the next run writes to.
    old = spark.createDataFrame([(day, folder, 10 ** 12, "x", '{"message_id": "1000000000000", "channel_name": "x"}')],
                                "day string, folder string, message_id bigint, channel_name string, line string")
    write_lake_lines(old, root)
    again = {tuple(r) for r in runs.scrape_export_to_lake(spark, small, lake_root=root).collect()}
    assert again == first | {(day, folder, 10 ** 12, "x", False)}
    assert read_lake_lines(spark, root).count() == len(again)
