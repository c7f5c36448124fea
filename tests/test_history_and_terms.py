"""The scraped lake's marts, post history, term patterns and image checks against brute-force versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postlens.functions.slugs import channel_folder
from postlens.operators.images import image_file_check
from postlens.operators.lake import latest_records
from postlens.plans import analyses, images, ingest, runs
from postlens.plans.defaults import AS_OF
from postlens.plans.warehouse import MessageWarehouse


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_scraped_marts_hold_picked_posts_and_what_the_lake_held(spark, folder):
    w = MessageWarehouse(spark, folder)
    picked = {(r.message_id, r.channel_name) for r in ingest.latest_per_channel(spark, folder).collect()}
    latest = {}
    placed = latest_records(w.normalized).withColumn("folder", channel_folder(F.col("channel_name")))
    for r in placed.collect():
        if (r.message_id, r.channel_name) in picked:
            day = str(r.post_date.date()) if r.post_date else AS_OF.isoformat()
            latest[r.message_id, r.channel_name] = (day, r.folder, r.post_date, r.message_text)
    replaced = {(day, f, key[0]) for key, (day, f, _, _) in latest.items()}
    touched = {(day, f) for day, f, _ in replaced}
    old, by_place = {}, {}
    for r in w.parsed.filter("reason is null").collect():
        *_, day, name = r.file_path.split("/")
        place = (day, name.removesuffix(".json"))
        row = ((r.written_at, r.file_path, r.position), (r.message_id, r.channel_name), r.message_date, r.message_text)
        if place in touched:  # a merge leaves one record of an id there
            if (*place, r.message_id) not in replaced:
                by_place[(*place, r.message_id)] = max(row, by_place.get((*place, r.message_id), row), key=lambda x: x[0])
        else:
            old[row[1]] = max(row, old.get(row[1], row), key=lambda x: x[0])
    for row in by_place.values():
        old[row[1]] = max(row, old.get(row[1], row), key=lambda x: x[0])
    expected = {key: (row[2], row[3]) for key, row in old.items()} | {key: v[2:] for key, v in latest.items()}
    published = runs.run_scraped_build(spark, folder, fail_on_checks=False)
    raw = spark.read.parquet(f"{published.root}/raw_messages")
    assert {(r.message_id, r.channel_name): (r.message_date, r.message_text) for r in raw.collect()} == expected


def test_history_equals_brute_force(spark, folder):
    copies = defaultdict(lambda: defaultdict(list))
    def low(row):
        return tuple((v is not None, v) if v is not None else (False,) for v in row)
    for r in MessageWarehouse(spark, folder).normalized.collect():
        copies[r.message_id, r.channel_name][r.fetched_at].append(
            (r.views, r.forwards, r.post_text, r.post_date, r.has_media, r.image_path))
    expected = set()
    for key, times in copies.items():
        versions = []
        for at in sorted(times):
            views, forwards, text, date, media, image = max(times[at], key=low)
            now = (date, text or "", views, forwards, media, image)
            if not versions or versions[-1][1] != now:
                versions.append((at, now))
        ends = [at for at, _ in versions[1:]] + [None]
        expected |= {(*key, i + 1, at, end, *now) for i, ((at, now), end) in enumerate(zip(versions, ends))}
    rows = [tuple(r) for r in ingest.message_history(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_term_shares_and_pairs_equal_brute_force(spark, folder):
    posts = []
    for r in MessageWarehouse(spark, folder).facts_named.select("channel_name", F.lower("message_text").alias("t")).collect():
        posts.append((r.channel_name, {t for t in (r.t or "").split(" ") if len(t) >= 3 and not (t.isascii() and t.isdigit())}))
    size = Counter(channel for channel, _ in posts)
    shares = analyses.channel_term_share(spark, folder).collect()
    assert len(shares) == len(size) * len({r.term for r in shares})
    for r in shares:
        n = sum(channel == r.channel_name and r.term in terms for channel, terms in posts)
        assert (r.posts, r.mentioning_posts, r.share) == (size[r.channel_name], n, n / size[r.channel_name])
    least = 0.05
    single = Counter(t for _, terms in posts for t in terms)
    common = {t for t, n in single.items() if n / len(posts) >= least}
    pairs = Counter(p for _, terms in posts for p in combinations(sorted(terms & common), 2))
    expected = {p: n for p, n in pairs.items() if n / len(posts) >= least}
    got = {(r.term_a, r.term_b): r for r in analyses.frequent_term_pairs(spark, folder, least).collect()}
    assert {p: r.posts_together for p, r in got.items()} == expected
    for (a, b), r in got.items():
        assert r.lift == pytest.approx(r.posts_together * len(posts) / (single[a] * single[b]))


def test_image_files_are_told_by_their_first_bytes(spark, folder):
    # Made up for the test: signatures without pictures, and files that are no images.
    rows = [("a/1.jpg", b"\xff\xd8\xff\xe0", "jpeg", "ok"), ("a/2.JPEG", b"\x89PNG\r\n\x1a\n", "png", "wrong_extension"),
            ("a/3.webp", b"RIFF\0\0\0\0WEBPVP8", "webp", "ok"), ("a/4.webp", b"RIFF\0\0\0\0WEB", None, "not_image"),
            ("a/5.png", b"", None, "empty"), ("a/6.png", b"gif89a", None, "not_image"), ("a/7.png", b"GIF89a", "gif", "wrong_extension")]
    made = spark.createDataFrame([(p, bytearray(c)) for p, c, *_ in rows], "path string, content binary")
    assert {tuple(r) for r in image_file_check(made).collect()} == {(p, f, s) for p, _, f, s in rows}
    checked = images.image_file_check(spark, folder)
    assert checked.count() == images.image_scan(spark, folder).count()
