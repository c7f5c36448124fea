"""The corpus operators against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from postlens.llm import bpe, jaccardjoin, katz, language, mixing, pivotsearch, prefixforest, quality, suffixdedup, tokenfiles
from postlens.llm.jobs import tokenizer_spec

SCHEMA = "doc_id long, text string, lang string, source string, runs int, _first int, copies int, _id int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0d]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, exact and near copies, shared passages, odd texts, repeated rows."""
    draw = random.Random(4)
    def prose(n):
        return " ".join(draw.choice(["the", "of", "Ort", "café", "tion", "ly"]) + draw.choice("abcdefgh") * draw.randint(0, 3) for _ in range(n)) + "."
    passage, long = prose(80), prose(400)
    texts = [prose(draw.randint(1, 300)) for _ in range(30)]
    texts += [long, long, long.replace("the", "THE", 3), long.replace(" of", " xx", 2), prose(20) + passage, passage + prose(30), prose(9) + passage + prose(9)]
    texts += [None, "", " \n\t", "a", "ab cd", "ab cd", "12 34", "ΑΣ <|endoftext|> 漢字", "ab" * 3000, "Er " * 200, "é" * 150, "\x1c x\x85y"]
    made = [(i, t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None]), 1, 2, 3, 4) for i, t in enumerate(texts)]
    return made + made[2:4] + made[30:31]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_are_removed_wherever_they_start(docs, rows, nothing):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = collections.Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = []
    for doc_id, text in texts:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(text) else 0
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffixdedup.remove_repeats(docs).collect())) == sorted(want)
    assert suffixdedup.remove_repeats(nothing).count() == 0
    left = suffixdedup.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == len(rows)


def test_near_copies_are_grouped_through_any_links(docs, rows, nothing):
    sets = []
    for r in rows:
        w = words_of(r[1])
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    want = sorted((r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group))
    assert sorted(map(tuple, jaccardjoin.near_copies(docs).collect())) == want
    assert jaccardjoin.near_copies(nothing).count() == 0
    kept = jaccardjoin.one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted({w[2] for w in want})


def test_similar_sets_always_share_a_signature():
    draw, levels = np.random.default_rng(1), jaccardjoin.Levels(90)
    for size in (9, 10, 19, 37, 100, 250):
        for _ in range(40):
            own = np.unique(draw.integers(0, 2 ** 63, size, dtype=np.uint64))
            other = np.unique(np.concatenate([own[draw.permutation(len(own))[len(own) // 19:]], draw.integers(0, 2 ** 63, len(own) // 21, dtype=np.uint64)]))
            both = len(np.intersect1d(own, other))
            if 100 * both >= 90 * (len(own) + len(other) - both) and both < max(len(own), len(other)):
                assert np.intersect1d(jaccardjoin.signatures(own, levels), jaccardjoin.signatures(other, levels)).size


def test_sets_alike_by_four_fifths_share_neighbours_and_fit_by_parities():
    draw = np.random.default_rng(1)
    compared = 0
    for size in (4, 5, 9, 16, 17, 40, 130, 250):
        for _ in range(60):
            own = np.unique(draw.integers(0, 2 ** 63, size, dtype=np.uint64))
            gone, new = draw.integers(0, len(own) // 5 + 1), draw.integers(0, len(own) // 4 + 1)
            other = np.unique(np.concatenate([draw.permutation(own)[gone:], draw.integers(0, 2 ** 63, new, dtype=np.uint64)]))
            both = len(np.intersect1d(own, other))
            if 100 * both >= 80 * (len(own) + len(other) - both) and both < max(len(own), len(other)):
                compared += 1
                assert np.intersect1d(*(jaccardjoin.neighbour_signatures(s, 80) for s in (own, other))).size
                for pair in ((own, other), (other, own)):
                    found = jaccardjoin.maybe_similar(np.array(list(map(len, pair))), [jaccardjoin.parities(s) for s in pair], 80)
                    assert found[0] == found[1]
    assert compared > 100
    apart = [np.unique(draw.integers(0, 2 ** 63, 200, dtype=np.uint64)) for _ in range(9)]
    assert len(set(jaccardjoin.maybe_similar(np.array(list(map(len, apart))), [jaccardjoin.parities(s) for s in apart], 80))) == 9


def test_the_corpus_keeps_one_of_texts_alike_by_four_fifths(spark):
    """Made-up texts: copies with some changed words, and texts that only share a passage."""
    import corpus_pipeline
    draw = random.Random(8)
    texts, shared = [], [f"s{k}" for k in range(40)]
    for _ in range(40):
        base = [f"w{draw.randint(0, 10 ** 6)}" for _ in range(draw.choice([8, 30, 100, 300]))]
        texts.append(base + shared * draw.randint(0, 1))
        for _ in range(draw.randint(0, 3)):
            copy = list(texts[-1])
            for _ in range(draw.randint(1, 1 + len(copy) // 40)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 10 ** 6)}"
            texts.append(copy)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted(group.index(g) for g in set(group))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == want
    assert len(want) < len(texts)


def test_different_texts_stay_whatever_their_ids(spark):
    """Made-up rows: null and shared ids, a copy under a null id, a repeated row and texts without words."""
    made = [(None, "one two three four"), (None, "five six seven eight"), (None, "nine ten"), (7, "red green blue"), (7, "salt and pepper"),
            (8, "nine ten"), (9, "left right"), (9, "left right"), (None, None), (None, " "), (None, " ")]
    kept = jaccardjoin.one_per_group(spark.createDataFrame(made, "doc_id long, text string").repartition(3))
    want = [row for row in made if row != (None, "nine ten")]
    want.remove((9, "left right"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)


def test_mix_meets_its_targets(docs, rows, nothing):
    found = mixing.mix_sources(docs).collect()
    size = collections.Counter()
    for r in rows:
        size[r[3]] += len(words_of(r[1]))
    names, total = sorted(size, key=lambda s: (s is None, s)), 1.5 * sum(size.values())
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:  # shares beyond the cap go back to the others
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * size[s]}
        if not over:
            break
        target |= {s: 2 * size[s] for s in over}
        open_ -= over
    target |= share
    assert {round(r.target, 6) for r in found} == {round(t, 6) for t in target.values()}
    source, longest = {r[0]: r[3] for r in rows}, max(r.size for r in found)
    for s in names:
        assert abs(sum(r.taken for r in found if source[r.doc_id] == s) - target[s]) <= longest
    assert all(r.taken <= 2 * r.size for r in found)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    unique = docs.dropDuplicates(["doc_id"])
    assert mixing.mixed_documents(unique).columns == docs.columns
    assert mixing.mix_sources(nothing).count() == 0


def test_encoding_equals_the_tokenizers_library(docs, rows, nothing):
    from tokenizers import Tokenizer
    spec = tokenizer_spec()
    whole = Tokenizer.from_str(spec)
    ids = [whole.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = sorted((r[0], len(x), digest(" ".join(map(str, x))), digest(whole.decode(x, skip_special_tokens=False))) for r, x in zip(rows, ids))
    assert sorted(map(tuple, bpe.encode_documents(docs, spec).collect())) == want
    assert bpe.encode_documents(nothing, spec).count() == 0
    encoder = bpe.WordEncoder(spec)
    assert encoder.readable(i for part in encoder.encode("Hello wörld 漢字") for i in part) == "hello wörld 漢字"
    draw = random.Random(2)
    for _ in range(20):  # a small window gives the same tokens as the whole word
        word = [encoder.vocab[draw.choice("thernadi")] for _ in range(400)]
        assert list(encoder.transducer.stream(iter(word), block=3)) == encoder.transducer.merge(word)[0]


def test_streamed_words_follow_chains_of_earlier_merges():
    """Made-up merge lists; in the first, the end of "a" in "abcde" depends on "e"."""
    draw, lists = random.Random(5), [[("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]]
    for _ in range(3000):
        tokens, merges = list("abcdef"), []
        for _ in range(draw.randint(3, 14)):
            pair = draw.choice(tokens), draw.choice(tokens)
            if pair not in merges and len("".join(pair)) < 9:
                merges.append(pair)
                tokens.append("".join(pair))
        lists.append(merges)
    for merges in lists:
        ids = {t: i for i, t in enumerate(sorted({*"abcdef", *map("".join, merges)}))}
        transducer = bpe.Transducer(merges, ids, {i: len(t) for t, i in ids.items()})
        word = [ids[c] for c in "abcde" * 5 + "".join(draw.choices("abcdef", k=100))]
        assert list(transducer.stream(iter(word), block=1)) == transducer.merge(word)[0]


def test_token_files_come_back_in_order(spark, docs, rows, nothing):
    from tokenizers import Tokenizer
    whole, start, want = Tokenizer.from_str(tokenizer_spec()), 0, []
    for r in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = np.array(whole.encode(r[1] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        want.append((r[0], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    path = tokenfiles.write_tokens(docs, tokenizer_spec())
    assert sorted(map(tuple, tokenfiles.read_tokens(spark.read.parquet(path)).collect())) == want
    assert tokenfiles.read_tokens(spark.read.parquet(tokenfiles.write_tokens(nothing, tokenizer_spec()))).count() == 0
    ids = np.random.default_rng(0).integers(0, 70_000, 5_000)
    code = tokenfiles.Packed(tokenfiles.pack(ids))
    assert [code[i] for i in (0, 511, 512, 513, 4_999)] == ids[[0, 511, 512, 513, 4_999]].tolist()
    assert (code.slice(700, 3_000) == ids[700:3_000]).all()


def test_only_words_that_the_tokenizer_may_change_take_a_whole_encoding():
    from tokenizers import Tokenizer
    whole, sent = Tokenizer.from_str(tokenizer_spec()), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    table = tokenfiles.WordTable(tokenizer_spec())
    table.tokenizer = Recorder()
    text = "Nothing cafés don't 12 nothing, <unk> everything e\u0301t"
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ids, _ = table.encode(data, np.array([0, len(data)]))
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sent and not any(re.fullmatch("[a-z]+", t) for t in sent)


def test_word_pair_model_sums_to_one_and_scores_every_text(docs, rows, nothing):
    found = katz.score_texts(docs).collect()
    tokens = {r[0]: len(words_of(r[1])) + 1 for r in rows}
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted((r[0], tokens[r[0]]) for r in rows)
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)
    singles = katz.Singles(np.array([9, 4, 2, 1, 1, 0, 0]), 40)
    counts = np.array([1, 1, 1, 1, 2, 2, 3, 4, 25])
    assert abs(singles.probability(counts).sum() + singles.unknown - 1) < 1e-9
    assert katz.score_texts(nothing).count() == 0


def test_classifiers_on_texts_kept_aside(spark, data_root, docs, rows, nothing):
    base = f"{data_root}/sf0.01"
    real, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    scored = quality.score_quality(real, labels).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    named = language.identify_language(real).filter("held_out").join(real.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in named]) > 0.97
    odd = {r.doc_id: r for r in language.identify_language(docs).collect()}
    assert all(odd[r[0]].lang_pred == "und" for r in rows if not any(map(str.isalpha, r[1] or "")))
    assert quality.score_quality(docs, labels.limit(0)).count() == len(rows)
    assert quality.good_documents(nothing, labels.limit(0)).count() == language.identify_language(nothing).count() == 0


def test_vector_searches(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=16).astype(np.float32)]) for i in range(600)]
    vectors[7] = (7, vectors[8][1])  # a tie
    odd = [(1000, None), (1100, [1.0, None]), (1200, [float("nan")] * 16), (1300, [float("inf")] * 16)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = np.floor(np.array([v for _, v in vectors]) * 1024)
    want = []
    for q in range(0, 600, 100):
        scores = [(-int(whole[q] @ whole[i]), i) for i in range(600) if i != q]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:10])]
    assert sorted(map(tuple, pivotsearch.exact_top_k(table).collect())) == want
    exact = np.array([v for _, v in vectors])
    near = collections.defaultdict(set)
    for r in prefixforest.approximate_neighbours(table).collect():
        near[r.query_id].add(r.vec_id)
        assert abs(r.score - exact[r.query_id] @ exact[r.vec_id]) < 1e-9
    hits = [len(near[q] & set(sorted((i for i in range(600) if i != q), key=lambda i: -exact[q] @ exact[i])[:20])) / 20 for q in range(0, 600, 20)]
    assert np.mean(hits) >= 0.9
    assert pivotsearch.exact_top_k(table.limit(0)).count() == prefixforest.approximate_neighbours(table.limit(0)).count() == 0


def twins():
    """Two different words of 2,048 letters whose polynomial hashes modulo 2**64 agree for every base."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_words_with_equal_polynomial_hashes_stay_apart(spark):
    from tokenizers import Tokenizer
    rows = list(enumerate(twins()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.component_id for r in jaccardjoin.near_copies(docs).collect()} == {0, 1}
    whole = Tokenizer.from_str(tokenizer_spec())
    want = [zlib.crc32(np.array(whole.encode(t, add_special_tokens=False).ids + [2], dtype="<u4").tobytes()) for _, t in rows]
    found = tokenfiles.read_tokens(spark.read.parquet(tokenfiles.write_tokens(docs, tokenizer_spec()))).orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in found] == want
    training = [i for i in range(20) if zlib.crc32(str(i).encode()) % 7 != 2][:3]
    made = spark.createDataFrame([(training[0], rows[0][1]), (training[1], rows[0][1]), (training[2], rows[1][1])], "doc_id long, text string")
    scores = {r.doc_id: r.base_score for r in katz.score_texts(made).collect()}
    # of six tokens, the first word is two, the second one, the end three
    assert abs(scores[training[0]] - np.log10(3 / 10 * 4 / 10)) < 1e-9 and abs(scores[training[2]] - np.log10(2 / 10 * 4 / 10)) < 1e-9


def test_mix_of_shared_and_missing_ids(spark):
    """Made-up rows: a third id for three texts, three rows without an id, and a repeated row."""
    made = [(1, "a b c", "x"), (1, "d e f", "x"), (1, "g h", "y"), (None, "i j", "y"), (None, "k l", None), (None, None, "x"), (2, "m n o", "y"), (3, "p q", "x"), (3, "p q", "x")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string")
    found = collections.Counter(map(tuple, mixing.mixed_documents(docs).collect()))
    assert set(found) <= set(made) and max(found.values()) <= 4
    wanted = sum(r.copies for r in mixing.mix_sources(docs).collect())
    assert abs(sum(found.values()) - wanted) <= 1


def test_the_neighbours_of_one_common_line_are_not_linked(spark):
    """Made-up texts: 1,200 unlike ones with one line in common, and a near copy of the first."""
    draw = random.Random(3)
    texts = [" ".join(f"w{draw.randint(0, 9 ** 9)}" for _ in range(21)) + " this line stands in every one of these texts" for _ in range(1200)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in jaccardjoin.near_copies(docs, 80, 5).collect()}
    assert found.pop(1200) == 0 and all(a == b for a, b in found.items())


def test_all_stages_run_on_odd_rows(spark, docs):
    import corpus_pipeline
    from pyspark.sql import functions as F
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    rows = quality.good_documents(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert rows.count() == docs.count()
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        rows = stage(spark, rows, "")
        assert rows.columns == docs.columns
    assert corpus_pipeline.encode(spark, rows, "").count() == rows.count() > 0
