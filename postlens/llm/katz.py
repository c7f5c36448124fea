"""Scoring texts with a Katz backoff model of word pairs, counted over the whole corpus.

A word pair that was seen has its Good-Turing discounted relative frequency; what the discounts leave of a
history goes to all other words in proportion to their own probability, scaled so that everything sums to one.  One
unknown word stands for all words that were never seen.

Texts are kept in chunks of some megabytes.  A chunk never moves its tokens to the counts: it lists its distinct words
and pairs once, deals the lists out to buckets by hash, and each bucket counts what all chunks sent and
answers every chunk in the order of its list.  A frequent history is dealt over several buckets, in proportion to its
count, so no bucket grows with one word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.classifying import fold
from postlens.llm.textbytes import LOWER, Hashed, Powers, flat, mix, pieces, words
from postlens.session import new_output_dir

CHUNK_BYTES = 8 << 20
BUCKET_ENTRIES = 1 << 18
#: Good-Turing discounts apply to counts up to this one.
DISCOUNTED = 5
_END = np.uint64(0x5DEECE66D)
_WORDS, _PAIRS = 0, 1


def good_turing(classes: np.ndarray) -> np.ndarray:
    """Discount factor of each count from 0 to ``DISCOUNTED``; ``classes[r]`` is how many kinds occurred r times.

    Copied texts make some counts more frequent than smaller ones, which would turn discounts into raises.  A
    power law through the class sizes then takes their place, and a fixed discount of one half where even that
    does not fall steeply enough.
    """
    k = DISCOUNTED
    r = np.arange(1, k + 2, dtype=np.float64)
    given = classes[1:k + 2].astype(np.float64)
    if (given > 0).all():
        slope, height = np.polyfit(np.log(r), np.log(given), 1)
        for sizes in (given, np.exp(height) * r ** slope):
            beyond = (k + 1) * sizes[k] / sizes[0]
            factors = (r[1:] * sizes[1:] / (r[:-1] * sizes[:-1]) - beyond) / (1 - beyond)
            if beyond < 1 and ((factors > 0) & (factors < 1)).all():
                return np.concatenate([[1.0], factors])
    return np.concatenate([[1.0], 1 - 0.5 / r[:-1]])


class Singles:
    """Probabilities of single words from their counts."""

    def __init__(self, classes: np.ndarray, total: int) -> None:
        self.total, self.kinds = total, int(classes[0])
        self.factors = good_turing(classes)
        r = np.arange(1, DISCOUNTED + 1)
        left = (classes[1:DISCOUNTED + 1] * r * (1 - self.factors[1:])).sum()
        self.bump = 0 if left > 0 else 1  # nothing was rare: the unknown word counts as seen once
        self.unknown = (left + self.bump) / (total + self.bump)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        seen = self.factors[np.where(counts <= DISCOUNTED, counts, 0)] * counts / max(1, self.total + self.bump)
        return np.where(counts > 0, seen, self.unknown)


def _classes(counts: np.ndarray) -> np.ndarray:
    """How many kinds were seen at all (place 0), and how many exactly 1, 2, ... ``DISCOUNTED`` + 1 times."""
    out = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[:DISCOUNTED + 2]
    out[0] = (counts > 0).sum()
    return out


def _packed(values: np.ndarray) -> bytes:
    """An array in little space: first bytes of all values, then their second bytes and so on, compressed.

    Most counts are small and numbers of one bucket share their high bytes, so little more than the low bytes remains.
    """
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(values).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _sizes(column) -> list[int]:
    """How many values each packed array of a column has."""
    return [int.from_bytes(x.as_py()[:8], "little") for x in column]


def _unpacked(code: bytes, dtype) -> np.ndarray:
    count, width = int.from_bytes(code[:8], "little"), np.dtype(dtype).itemsize
    if not count:
        return np.zeros(0, dtype=dtype)
    planes = np.frombuffer(pa.decompress(code[8:], count * width, "zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(dtype).reshape(count)


def _array(column, dtype) -> np.ndarray:
    """A column of packed arrays as one array."""
    return np.concatenate([_unpacked(x.as_py(), dtype) for x in column] or [np.zeros(0, dtype=dtype)])


def _batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def cut_chunks(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Texts as chunks of numbered words, with each chunk's distinct words and their counts in the training texts."""
    schema = pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.list_(pa.bool_())), ("ends", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("counts", pa.binary()), ("tokens", pa.binary()), ("n_words", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, number = Powers(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, "text", CHUNK_BYTES):
                data, offsets = flat(part["text"])
                data = LOWER[data]
                start, end, before = words(data, offsets)
                keys = mix(Hashed(data, powers).spans(start, end)) if len(start) else np.zeros(0, dtype=np.uint64)
                keys = np.insert(keys, before[1:], _END)
                ends = before[1:] + np.arange(1, len(part) + 1)
                own, tokens = np.unique(keys, return_inverse=True)
                held = np.array(part["held"].to_pylist(), dtype=bool)
                learnt = np.repeat(~held, np.diff(ends, prepend=0))
                counts = np.bincount(tokens[learnt], minlength=len(own))
                yield _batch({"chunk": [number], "doc_ids": [part["doc_id"].to_pylist()], "held": [held.tolist()], "ends": [ends],
                              "words": [_packed(own)], "counts": [_packed(counts.astype(np.int32))],
                              "tokens": [_packed(tokens.astype(np.int32))], "n_words": [len(own)], "n_tokens": [len(tokens)]}, schema)
                number += 1

    held = F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held")
    path = new_output_dir(docs.sparkSession, "language-model")
    (docs.select(F.col("doc_id").cast("long"), "text", held)
         .mapInArrow(run, "chunk long, doc_ids array<long>, held array<boolean>, ends array<long>, words binary, counts binary, tokens binary, "
                          "n_words long, n_tokens long")
         .write.option("compression", "zstd").parquet(path))
    return docs.sparkSession.read.parquet(path)


_ANSWER = pa.schema([("chunk", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("counts", pa.binary()), ("more", pa.binary())])
_ANSWER_SQL = "chunk long, kind int, bucket int, counts binary, more binary"


def count_words(chunks: DataFrame, buckets: int) -> DataFrame:
    """Answers each chunk with the count of its words over all chunks and a number for each word."""
    edges = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets if buckets > 1 else 0)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, counts = _unpacked(row["words"], np.uint64), _unpacked(row["counts"], np.int32)
                at = [0, *np.searchsorted(own, edges), len(own)]
                parts = [(b, row["chunk"], _packed(own[i:j]), _packed(counts[i:j])) for b, (i, j) in enumerate(zip(at, at[1:])) if j > i]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                                                 ["bucket", "chunk", "words", "counts"])

    def count(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        own, which = np.unique(_array(table["words"], np.uint64), return_inverse=True)
        total = np.bincount(which, weights=_array(table["counts"], np.int32)).astype(np.int64)
        # the bucket in the highest bits and zeros between, which pack well
        numbers = np.uint64(bucket << min(63, 64 - (buckets - 1).bit_length())) + np.arange(len(own), dtype=np.uint64)
        ends = np.cumsum(_sizes(table["words"]))
        chunks_ = [*table["chunk"].to_pylist(), -1]
        parts = [which[i:j] for i, j in zip([0, *ends], ends)]
        counts = [_packed(total[p]) for p in parts] + [np.append(_classes(total), total.sum()).astype(np.int64).tobytes()]
        more = [_packed(numbers[p]) for p in parts] + [b""]
        return pa.Table.from_batches([_batch({"chunk": chunks_, "kind": [_WORDS] * len(chunks_), "bucket": [bucket] * len(chunks_),
                                              "counts": counts, "more": more}, _ANSWER)])

    return (chunks.select("chunk", "words", "counts").mapInArrow(deal, "bucket int, chunk long, words binary, counts binary")
            .groupBy("bucket").applyInArrow(count, _ANSWER_SQL))


class Chunk:
    """A chunk with the answers about its words; lists its distinct pairs by bucket, the same way each time."""

    def __init__(self, row: dict, answers: pa.Table, singles: Singles, buckets: int) -> None:
        order = np.argsort(answers["bucket"].to_numpy())
        answers = answers.take(order)
        self.row, self.seen = row, _array(answers["counts"], np.int64)
        numbers = _array(answers["more"], np.uint64)
        self.tokens = _unpacked(row["tokens"], np.int32).astype(np.int64)
        self.ends = np.array(row["ends"], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.learnt = np.repeat(~np.array(row["held"], dtype=bool), self.ends - self.starts)
        self.single = singles.probability(self.seen)
        # the end mark of the text before stands ahead of each text
        history = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        pairs, self.which = np.unique(history * len(self.seen) + self.tokens, return_inverse=True)
        self.history, self.word = pairs // len(self.seen), pairs % len(self.seen)
        self.known = np.flatnonzero(self.seen[self.history] > 0)  # an unknown history has no pairs
        history, word = self.history[self.known], self.word[self.known]
        spread = np.minimum(1 + self.seen // BUCKET_ENTRIES, buckets)
        place = mix(numbers)
        share = (mix(numbers[word] + np.uint64(1)) % spread[history].astype(np.uint64)).astype(np.int64)
        base = (place % np.uint64(buckets)).astype(np.int64)
        bucket = (base[history] + share) % buckets
        self.order = np.lexsort((word, history, bucket))
        self.bucket = bucket[self.order]
        # a spread history asks all its buckets, as each has a part of its sums
        heads = np.unique(history)
        times = spread[heads]
        step = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        asked = np.unique((np.repeat(base[heads], times) + step) % buckets * len(self.seen) + np.repeat(heads, times))
        self.head_bucket, self.head = asked // len(self.seen), asked % len(self.seen)
        self.sizes = np.diff(np.searchsorted(self.bucket * len(self.seen) + history[self.order], np.append(asked, np.iinfo(np.int64).max)))
        self.numbers = numbers

    def requests(self) -> Iterator[tuple]:
        """Per bucket: histories, how many pairs each has, and of each pair the word, its own count and the pair's count here."""
        pairs = self.known[self.order]
        here = np.bincount(self.which[self.learnt], minlength=len(self.history))[pairs].astype(np.int32)
        word = self.word[pairs]
        for bucket in np.unique(self.head_bucket):
            a, b = np.searchsorted(self.head_bucket, [bucket, bucket + 1])
            i, j = np.searchsorted(self.bucket, [bucket, bucket + 1])
            yield (int(bucket), self.row["chunk"], _packed(self.numbers[self.head[a:b]]), _packed(self.sizes[a:b].astype(np.int32)),
                   _packed(self.numbers[word[i:j]]), _packed(self.seen[word[i:j]]), _packed(here[i:j]))

    def scores(self, answers: pa.Table, factors: np.ndarray) -> np.ndarray:
        """log10 probability of each text."""
        answers = answers.take(np.argsort(answers["bucket"].to_numpy()))
        counts = np.zeros(len(self.history), dtype=np.int64)
        counts[self.known[self.order]] = _array(answers["counts"], np.int32)
        sums = np.zeros((len(self.seen), 2))
        np.add.at(sums, self.head, _array(answers["more"], np.float64).reshape(-1, DISCOUNTED + 1) @ np.column_stack(
            [np.append(np.arange(1, DISCOUNTED + 1) * (1 - factors[1:]), 0.0), np.append(np.zeros(DISCOUNTED), 1.0)]))
        left, taken = sums.T
        bump = (left <= 0).astype(np.float64)  # no pair was rare: one more occurrence makes room for the others
        size = np.maximum(self.seen, 0) + bump
        backoff = np.where(self.seen > 0, (left + bump) / size / np.maximum(1 - taken, 1e-300), 1.0)
        found = factors[np.where(counts <= DISCOUNTED, counts, 0)] * counts / size[self.history]
        chance = np.where(counts > 0, found, backoff[self.history] * self.single[self.word])
        return np.add.reduceat(np.log10(chance)[self.which], self.starts)


def count_pairs(requests: DataFrame, singles: Singles) -> DataFrame:
    """Answers each chunk with the counts of its pairs, and for each history how many different pairs it has of each rare count,
    and the summed single probability of the words seen after it."""
    def count(table: pa.Table) -> pa.Table:
        heads, sizes = _array(table["heads"], np.uint64), _array(table["sizes"], np.int32)
        word, seen, here = _array(table["words"], np.uint64), _array(table["seen"], np.int64), _array(table["here"], np.int32)
        own, which = np.unique(heads, return_inverse=True)
        history = np.repeat(which, sizes)
        _, first, pair = np.unique(mix(own[history]) ^ mix(word + np.uint64(1)) * np.uint64(3), return_index=True, return_inverse=True)
        total = np.bincount(pair, weights=here, minlength=len(first)).astype(np.int64)
        of = history[first]
        sums = np.zeros((len(own), DISCOUNTED + 1))
        for r in range(1, DISCOUNTED + 1):
            sums[:, r - 1] = np.bincount(of[total == r], minlength=len(own))
        sums[:, -1] = np.bincount(of, weights=np.where(total > 0, singles.probability(seen[first]), 0), minlength=len(own))
        ask, got = [np.cumsum(_sizes(table[c])) for c in ("heads", "words")]
        chunks = [*table["chunk"].to_pylist(), -1]
        counts = [_packed(total[pair[i:j]].astype(np.int32)) for i, j in zip([0, *got], got)] + [_classes(total).astype(np.int64).tobytes()]
        more = [_packed(sums[which[i:j]].ravel()) for i, j in zip([0, *ask], ask)] + [b""]
        return pa.Table.from_batches([_batch({"chunk": chunks, "kind": [_PAIRS] * len(chunks), "bucket": [table["bucket"][0].as_py()] * len(chunks),
                                              "counts": counts, "more": more}, _ANSWER)])

    return requests.groupBy("bucket").applyInArrow(count, _ANSWER_SQL)


def _stored(df: DataFrame) -> DataFrame:
    path = new_output_dir(df.sparkSession, "language-model")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _totals(answers: DataFrame) -> np.ndarray:
    """The sum of what each bucket says about all its words or pairs: a few numbers a bucket."""
    rows = answers.filter("chunk = -1").select("counts").collect()
    return sum((np.frombuffer(r[0], np.int64) for r in rows), np.zeros(1, dtype=np.int64))


def score_texts(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every whole text with a model learnt from all texts outside the held-out fold.

    ``docs`` needs ``doc_id`` and ``text``.  Tokens are the words (runs without ASCII white space, A-Z in lower case), then one end; a null
    text is its end alone.  Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one smoothed single words) and ``score`` (under the Katz model).
    """
    chunks = cut_chunks(docs, folds, held_out)
    n_words, n_tokens = chunks.agg(F.sum("n_words"), F.sum("n_tokens")).first()
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    if not n_tokens:
        return docs.sparkSession.createDataFrame([], schema)
    buckets = -(-n_tokens // BUCKET_ENTRIES)
    words_ = _stored(count_words(chunks, -(-n_words // BUCKET_ENTRIES)))
    *classes, total = _totals(words_)
    singles = Singles(np.array(classes), int(total))

    def ask(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [r for row in left.to_pylist() for r in Chunk(row, right, singles, buckets).requests()]
        kinds = [("bucket", pa.int32()), ("chunk", pa.int64()), *((c, pa.binary()) for c in ("heads", "sizes", "words", "seen", "here"))]
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds, zip(*rows) if rows else [[]] * len(kinds))})

    slim = chunks.select("chunk", "doc_ids", "held", "ends", "tokens")
    requests = (slim.groupBy("chunk").cogroup(words_.filter("chunk >= 0").groupBy("chunk"))
                .applyInArrow(ask, "bucket int, chunk long, heads binary, sizes binary, words binary, seen binary, here binary"))
    pairs = _stored(count_pairs(requests, singles))
    factors = good_turing(np.resize(_totals(pairs), DISCOUNTED + 2))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        kind = right["kind"].to_numpy()
        about_words, about_pairs = right.take(np.flatnonzero(kind == _WORDS)), right.take(np.flatnonzero(kind == _PAIRS))
        out = []
        for row in left.to_pylist():
            chunk = Chunk(row, about_words, singles, buckets)
            base = np.log10((chunk.seen + 1) / (singles.total + singles.kinds + 1))
            out.append(pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held"], pa.bool_()),
                                 "n_tokens": pa.array(chunk.ends - chunk.starts),
                                 "n_known": pa.array(np.add.reduceat((chunk.seen > 0)[chunk.tokens].astype(np.int64), chunk.starts)),
                                 "train_tokens": pa.array(np.full(len(chunk.ends), singles.total)),
                                 "base_score": pa.array(np.add.reduceat(base[chunk.tokens], chunk.starts)),
                                 "score": pa.array(chunk.scores(about_pairs, factors))}))
        return pa.concat_tables(out)

    answers = words_.unionByName(pairs).filter("chunk >= 0")
    return slim.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
