"""Toxicity scores, hard negatives and token alignment, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest

from postlens.llm import alignment, hardnegatives, toxicity
from postlens.llm.classifying import training_sample
from postlens.llm.jobs import tokenizer_pair

#: Made-up rows that any text operator has to bear: nulls, blanks, repeated rows, special tokens as text, a long word.
ODD = [(None, "no id"), (9001, None), (9002, ""), (9003, " \n"), (9004, "漢字 é \x00 Ωmega"), (9005, "<s> <|endoftext|> <0x41> a▁b"), (9006, "ab" * 3000),
       (9007, "twice"), (9007, "twice")]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, "x", 0.5) for row in ODD], "doc_id long, text string, _id int, label string, score double").repartition(3)


def test_toxicity_on_texts_kept_aside(spark, data_root, odd):
    base = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    found = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    aside = [r for r in found if r.held_out]
    assert np.mean([r.predicted for r in aside if r.toxic]) > 0.9
    assert np.mean([r.predicted for r in aside if not r.toxic]) < 0.04
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    scored = toxicity.score_toxicity(odd, labels).collect()
    assert sorted(str(r.doc_id) for r in scored) == sorted(str(i) for i, _ in ODD)
    assert toxicity.score_toxicity(odd, labels.limit(0)).count() == len(ODD)
    assert toxicity.score_toxicity(odd.limit(0), labels.limit(0)).count() == 0


def test_voters_that_repeat_each_other_speak_with_one_voice():
    """Made-up votes: three honest voters, one of them copied twenty times, and one that guesses."""
    draw = np.random.default_rng(2)
    toxic = draw.random(4000) < 0.3
    honest = [(toxic & (draw.random(4000) < 0.6)) | (draw.random(4000) < 0.05) for _ in range(3)]
    votes = np.column_stack([*honest, *[honest[0]] * 20, draw.random(4000) < 0.3])
    label = np.where(np.arange(4000) < 400, toxic, -1)
    found = toxicity.label_model(votes, label)[400:]
    assert np.mean((found > 0.5) == toxic[400:]) > 0.85
    alone = votes[400:, 0] & ~votes[400:, 1] & ~votes[400:, 2]
    assert found[alone].max() < 0.95  # twenty copies of one vote prove no more than one


def test_training_sample_is_drawn_by_id(spark):
    """Made-up rows: a very long text, a null text, repeated ids and labels."""
    rows = [(i, "x" * (100_000 if i == 3 else i + 1)) for i in range(20)] + [(3, "a"), (20, None), (None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, i % 2) for i in range(21)] + [(3, 1), (4, None), (None, 1)], "doc_id long, label int")
    found = training_sample(docs, labels)
    assert sorted(len(t) for t, _ in found) == [1, 1, 2, 3, *range(5, 21)]
    assert training_sample(docs.repartition(5), labels, 7) == found[:7]


def mined(rows, every):
    whole = {}
    for i, v, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2], r[1] if None not in r[1] else [])):
        if all(x is not None and np.isfinite(x) for x in v):
            whole.setdefault(i, (label, [int(np.floor(256 * x)) for x in v]))
    out = []
    for a, (label, v) in whole.items():
        if a % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
            for positive, p, _ in [s for s in scores if s[2] == label][:5]:
                hard = [(i, -s) for s, i, other in scores if other != label and -80 * positive <= -100 * s <= -100 * positive][:5]
                out += [(a, p, k + 1, i, -positive, s) for k, (i, s) in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    """Made-up vectors: equal ones, short ones, one family of near copies, nulls, non-finite and very large components, repeated ids."""
    monkeypatch.setattr(hardnegatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", 20)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=8).tolist(), int(draw.integers(3))) for i in range(500)]
    family = draw.normal(size=8)
    rows += [(500 + i, (family + draw.normal(size=8) / 50).tolist(), i % 2) for i in range(200)]
    rows += [(700 + i, rows[i][1], 1) for i in range(20)] + [(720, [1.0, 2.0], 0), (740, [3.0], 1)]
    rows += [(760, None, 1), (780, [1.0, None], 1), (800, [float("nan")] * 8, 1), (820, [float("inf")] * 8, 0), (840, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    rows += [rows[0], (20, [0.5] * 8, 2), (860, [1e12] * 8, 0), (880, [-1e12] * 8, 1)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    big = [r for r in hardnegatives.hard_negatives(table, every=20).collect()]
    limit = 2 ** 63 - 1
    want = [r for r in mined(rows, 20) if abs(r[4]) < limit and abs(r[5]) < limit]
    assert [r for r in sorted(map(tuple, big)) if r[4] < limit] == want
    assert hardnegatives.hard_negatives(table.limit(0)).count() == 0


def aligned_one_by_one(rows, pairs, pieces):
    found, seen = [], collections.Counter()
    for doc_id, text in rows:
        groups, sides = [], []
        for side in (pairs, pieces) if text else ():
            ids = side.encode([text])[0]
            sides.append((ids, list(itertools.accumulate(len(side.vocabulary.bytes[i]) for i in ids)), b"".join(side.vocabulary.bytes[i] for i in ids)))
        if sides and {s[2] for s in sides} == {(" " + text).encode()}:
            start = 0
            for end in sorted(set(sides[0][1]) & set(sides[1][1])):
                groups.append([[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends, _ in sides])
                start = end
        links = [link for group in groups for link in itertools.product(*group)]
        seen.update(set(links))
        found.append((doc_id, groups, links))
    best = collections.Counter()
    for (a, _), n in seen.items():
        best[a] = max(best[a], n)
    return [(doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links), sum(seen[x] == best[x[0]] for x in links),
             sum(seen[x] for x in links), hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else "")
            for doc_id, groups, links in found]


def test_alignment_equals_one_document_at_a_time(spark, odd, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 500)
    spec, model = tokenizer_pair()
    pairs, pieces = alignment.BytePairs(spec), alignment.Pieces(model)
    draw = random.Random(6)
    rows = [(i, "".join(draw.choice(["the ", "Straße ", "tion", "ing, ", "\n", "  ", "漢", "é", "42"]) for _ in range(draw.randint(1, 80)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd.select("doc_id", "text"))
    found = alignment.align_tokens(docs, spec, model).collect()
    assert sorted(map(tuple, found), key=str) == sorted(aligned_one_by_one(rows + ODD, pairs, pieces), key=str)
    assert alignment.align_tokens(odd, spec, model).count() == len(ODD)
    assert alignment.align_tokens(docs.limit(0), spec, model).count() == 0


def test_the_fast_byte_encoder_gives_the_ids_of_the_tokenizers_library():
    from tokenizers import Tokenizer
    spec, _ = tokenizer_pair()
    whole, fast, draw = Tokenizer.from_str(spec), alignment.BytePairs(spec), random.Random(1)
    whole.encode_special_tokens = True
    words = [t.decode("utf-8", "ignore") for t in fast.vocabulary.bytes]
    texts = words[::7] + ["".join(draw.choices(words, k=30)) for _ in range(500)] + [t for _, t in ODD if t] + [chr(c) + "a " + chr(c) for c in range(0x2000, 0x3100)]
    assert [e.ids for e in whole.encode_batch([" " + t for t in texts], add_special_tokens=False)] == fast.encode(texts)
