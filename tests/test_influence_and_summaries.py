"""Influence of channels by copied texts, and the variety of terms from stored daily summaries."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from postlens.operators.influence import copied_texts, repost_influence
from postlens.operators.summaries import period_variety, refresh_summaries, stored_summaries, trailing_variety

STAGED = "channel_name string, message_text string, message_date timestamp"
POSTS = "channel_name string, full_date date, message_id long, message_text string"


def _solved(copies: dict[tuple[str, str], int]) -> dict[str, float]:
    """Influences from the linear equations themselves, with the even spread of channels that copied nothing."""
    names = sorted({name for pair in copies for name in pair})
    n = len(names)
    passed = np.zeros((n, n))
    for (copier, source), texts in copies.items():
        passed[names.index(source), names.index(copier)] = texts
    total = passed.sum(axis=0)
    passed = np.where(total > 0, passed / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def test_sources_are_the_first_posters(spark):
    day = dt.datetime(2024, 5, 1)
    long = "the same words about the same offer, again and again"
    rows = [("b", long, day), ("a", f"  {long} ", day), ("c", long, day + dt.timedelta(1)), ("c", long, day + dt.timedelta(2)),
            ("d", long.upper(), day), ("e", "short", day), ("f", "short", day), ("g", None, day)]
    found = {(r.copier, r.source): r.texts for r in copied_texts(spark.createDataFrame(rows, STAGED)).collect()}
    assert found == {("b", "a"): 1, ("c", "a"): 1}


@pytest.mark.parametrize("copies", [
    {("a", "b"): 1},
    {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 2, ("c", "d"): 5},
    {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1, ("d", "a"): 7, ("e", "f"): 2},
])
def test_influence_solves_its_equations(spark, copies):
    table = spark.createDataFrame([(*pair, n) for pair, n in copies.items()], "copier string, source string, texts long")
    found = {r.channel_name: r.influence for r in repost_influence(table).collect()}
    assert found == pytest.approx(_solved(copies), rel=1e-7)
    assert sum(found.values()) == pytest.approx(1)


def test_no_copies_give_no_influence(spark):
    assert repost_influence(copied_texts(spark.createDataFrame([], STAGED))).collect() == []


def _exact(posts, day, channel, days=28):
    texts = [t for c, d, _, t in posts if channel in (None, c) and 0 <= (day - d).days < days]
    return len(texts), len({w for t in texts for w in (t or "").lower().split(" ") if len(w) > 2 and not w.isdigit()})


def _check(spark, root, posts):
    found = {(r.channel_name, r.full_date): (r.message_count, r.est_terms) for r in trailing_variety(stored_summaries(spark, root)).collect()}
    assert set(found) == {(c, d) for name, d, _, _ in posts for c in (name, None)}
    for (channel, day), (count, terms) in found.items():
        exact = _exact(posts, day, channel)
        assert count == exact[0] and terms == pytest.approx(exact[1], rel=0.1)


def test_summaries_follow_the_posts(spark, scratch):
    first = dt.date(2024, 3, 1)
    posts = [(f"c{i % 3}", first + dt.timedelta(i % 50), i, " ".join(f"Term{(i * 37 + j) % 5000}" for j in range(i % 40)))
             for i in range(600)] + [("c0", first, 1000, None), ("quiet", first, 1001, "12 345")]
    root = f"{scratch}/summaries"
    table = lambda rows: spark.createDataFrame(rows, POSTS)
    assert refresh_summaries(table(posts), root) == len({p[:2] for p in posts})
    _check(spark, root, posts)
    assert refresh_summaries(table(posts[::-1]), root) == 0

    # a new day, an edited text and a day that loses its only post
    later = [p for p in posts if p[0] != "quiet"] + [("c1", first + dt.timedelta(60), 2000, "entirely new words")]
    later[5] = (*later[5][:3], "edited text")
    assert refresh_summaries(table(later), root) == 3
    _check(spark, root, later)

    row = period_variety(stored_summaries(spark, root), first, first + dt.timedelta(9), ["c1", "c2"]).first()
    chosen = [p for p in later if p[0] in ("c1", "c2")]
    exact = _exact(chosen, first + dt.timedelta(9), None, 10)
    assert row.message_count == exact[0] and row.est_terms == pytest.approx(exact[1], rel=0.1)
    assert tuple(period_variety(stored_summaries(spark, root), dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first()) == (0, 0.0)
