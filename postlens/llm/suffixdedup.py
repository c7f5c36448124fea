"""Removal of long passages that occur more than once, by a hash-compared suffix sort.

A passage of 200 bytes counts as repeated if the same bytes also start anywhere else.  Sorting every suffix of
the corpus would move each byte 200 times, so suffixes are first brought together where they can match at all:
the smallest hash among the 32-byte strings inside a passage is the same wherever the passage occurs.
Runs of neighbouring passages with the same smallest hash form a block, about one for every 85 bytes.  Blocks
whose hash occurs once are done; blocks that are equal throughout are repeated throughout.  Only where blocks
share a hash but differ are suffixes sorted: by mergesort, with comparisons that find the common extension of two
suffixes by binary search over prefix hashes.  Neighbours in that order that agree over the whole length are
compared byte by byte, so no hash collision removes text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.textbytes import Hashed, Powers, flat, mix, pieces
from postlens.session import new_output_dir

LENGTH = 200
GRAM = 32


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` values from each position on, where that many follow."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def blocks_of(data: np.ndarray, offsets: np.ndarray, powers: Powers, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of passages with the same smallest gram hash: text number, start in the text, count of passages, the
    smallest hash, the hash of all bytes the run covers, and whether passages of the run may repeat within it."""
    names = ("text", "start", "count", "key", "content", "within")
    size = np.diff(offsets)
    if len(data) < length:
        return {name: np.zeros(0, dtype=np.int64) for name in names}
    hashed = Hashed(data, powers)
    at = np.arange(len(data) - GRAM + 1)
    grams = mix((hashed.sums[GRAM:] - hashed.sums[:-GRAM]) * hashed.down[:len(at)])
    least = sliding_min(grams, length - GRAM + 1)
    valid = np.zeros(len(least) + 1, dtype=bool)
    valid[:-1] = (np.repeat(offsets[1:], size)[:len(least)] - at[:len(least)]) >= length
    same = np.zeros(len(least) + 1, dtype=bool)  # continues the run before
    same[1:-1] = valid[1:-1] & valid[:-2] & (least[1:] == least[:-1])
    start = np.flatnonzero(valid & ~same)
    if not len(start):
        return {name: np.zeros(0, dtype=np.int64) for name in names}
    end = np.flatnonzero(valid[:-1] & ~same[1:])
    # the smallest gram leaves a passage, and the next passage has it again
    again = np.concatenate([[0], np.cumsum((grams[:len(least)] == least) & same[1:])])
    text = np.searchsorted(offsets, start, side="right") - 1
    return dict(zip(names, (text, start - offsets[text], end - start + 1, least[start].view(np.int64),
                            mix(hashed.spans(start, end + length)).view(np.int64), again[end + 1] > again[start])))


class SuffixOrder:
    """Mergesort of suffixes within groups, all groups and runs at once, compared over ``length`` bytes."""

    TOGETHER = 1 << 16

    def __init__(self, data: np.ndarray, powers: Powers, length: int = LENGTH) -> None:
        self.data, self.hashed, self.length = data, Hashed(data, powers), length

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes, at most ``length``: a binary search over hashes."""
        sums, down = self.hashed.sums, self.hashed.down
        base_a, base_b, scale_a, scale_b = sums[a], sums[b], down[a], down[b]
        def agree(size):
            return (sums[a + size] - base_a) * scale_a == (sums[b + size] - base_b) * scale_b
        found = np.where(agree(self.length), self.length, 0)
        rest = np.flatnonzero(found == 0)
        if len(rest):
            a, b, base_a, base_b, scale_a, scale_b = (x[rest] for x in (a, b, base_a, base_b, scale_a, scale_b))
            low, step = np.zeros(len(rest), dtype=np.int64), 1 << (self.length.bit_length() - 1)
            while step:
                size = np.minimum(low + step, self.length)
                low = np.where(agree(size), size, low)
                step >>= 1
            found[rest] = low
        return found

    def below(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        size = self.common(a, b)
        equal = size >= self.length
        size = np.minimum(size, self.length - 1)
        return np.where(equal, or_equal, self.data[a + size] < self.data[b + size])

    def sort(self, suffixes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Sort suffixes that stand group by group; ``begin`` and ``end`` are the bounds of each one's group."""
        order, width = suffixes.copy(), 1
        while (active := np.flatnonzero(end - begin > width)).size:
            own, first, last = order[active], begin[active], end[active]
            run = (active - first) // width
            low = np.minimum(first + (run ^ 1) * width, last)
            start, high = low.copy(), np.minimum(low + width, last)
            right = (run & 1).astype(bool)  # of equal suffixes, those of the left run come first
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                less = self.below(order[middle], own[open_], right[open_])
                low[open_[less]] = middle[less] + 1
                high[open_[~less]] = middle[~less]
            pair = first + (run & ~1) * width
            order[pair + (active - first) % width + (low - start)] = own
            width *= 2
        return order

    def repeated(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The suffixes whose first ``length`` bytes another suffix of the same group has too.

        Groups are sorted ``TOGETHER`` suffixes at a time; only a larger group takes more memory.
        """
        by_group = np.argsort(group, kind="stable")
        edges = np.append(np.flatnonzero(np.diff(group[by_group], prepend=-1)), len(group))
        cuts = np.unique(edges[np.searchsorted(edges, np.append(np.arange(0, len(group), self.TOGETHER), len(group)))])
        found = [self._repeated(suffixes[by_group[first:last]], edges[(edges >= first) & (edges <= last)] - first)
                 for first, last in zip(cuts[:-1], cuts[1:])]
        return np.sort(np.concatenate(found)) if found else suffixes[:0]

    def _repeated(self, suffixes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """As ``repeated``, for suffixes that stand group by group; ``edges`` are the bounds of the groups."""
        sizes = np.diff(edges)
        begin = np.repeat(edges[:-1], sizes)
        order = self.sort(suffixes, begin, begin + np.repeat(sizes, sizes))
        pairs = np.flatnonzero(begin[1:] == begin[:-1])
        pairs = pairs[self.common(order[pairs], order[pairs + 1]) >= self.length]
        passages = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        for at in range(0, len(pairs), 20_000):
            part = pairs[at:at + 20_000]
            wrong = (passages[order[part]] != passages[order[part + 1]]).any(axis=1)
            pairs[at:at + 20_000][wrong] = -1
        pairs = pairs[pairs >= 0]
        return np.unique(np.concatenate([order[pairs], order[pairs + 1]]))


def repeats_between(keys: np.ndarray, contents: pa.Array, powers: Powers, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For blocks sorted by key, the runs of passages that also occur in a block of the same key, or twice in their own."""
    data, offsets = flat(contents)
    hashed = Hashed(data, powers)
    count = np.diff(offsets) - length + 1
    block = np.repeat(np.arange(len(count)), count)
    at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + offsets[block]
    # equal passages have their smallest gram at the same distance
    grams = mix((hashed.sums[GRAM:] - hashed.sums[:-GRAM]) * hashed.down[:len(data) - GRAM + 1])
    owner = np.repeat(np.arange(len(count)), np.diff(offsets))[:len(grams)]
    marks = np.flatnonzero(grams == keys.view(np.uint64)[owner])
    distance = marks[np.searchsorted(marks, at)] - at
    group = np.unique(keys, return_inverse=True)[1][block] * length + distance
    found = SuffixOrder(data, powers, length).repeated(at, group)
    out: list[list[tuple[int, int]]] = [[] for _ in count]
    if len(found):
        owner = np.searchsorted(offsets, found, side="right") - 1
        cut = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner) != 0))
        for first, last in zip(np.append(0, cut + 1), np.append(cut, len(found) - 1)):
            out[owner[first]].append((int(found[first] - offsets[owner[first]]), int(found[last] - offsets[owner[first]])))
    return out


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of starts of repeated passages, as ``(_row, first, last)`` in bytes; ``docs`` has ``_row`` and ``text``."""
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in pieces(batch, "text", 1 << 19):
                found = blocks_of(*flat(part["text"]), powers, length)
                rows = part["_row"].to_numpy()[found.pop("text")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()), *(pa.array(found[c]).cast(t) for c, t in (
                        ("start", pa.int32()), ("count", pa.int32()), ("key", pa.int64()), ("content", pa.int64()), ("within", pa.bool_())))],
                    ["_row", "start", "count", "key", "content", "within"])

    path = new_output_dir(spark, "passages")
    (docs.select("_row", "text").mapInArrow(cut, "_row long, start int, count int, key long, content long, within boolean")
         .write.parquet(path))
    blocks = spark.read.parquet(path)
    shared = (blocks.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"),
                                        F.max("within").alias("within"))
              .select(F.col("key").alias("_key"), (F.col("a") != F.col("b")).alias("differ"), "within", (F.col("n") > 1).alias("several"))
              .filter("several or within"))
    met = blocks.drop("within").join(shared, F.col("key") == F.col("_key")).drop("_key")
    met_path = new_output_dir(spark, "passages")
    met.write.parquet(met_path)
    met = spark.read.parquet(met_path)
    whole = met.filter("several and not differ").select("_row", F.col("start").alias("first"), (F.col("start") + F.col("count") - 1).alias("last"))

    # one copy of each different block, with its bytes; a block met several times repeats throughout
    kinds = (met.filter("differ or not several").groupBy("key", "content")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_row", "start", "count")).alias("at")))
    wanted = kinds.select(F.col("at._row").alias("_at"), "key", "content", "n", "at.start", "at.count")
    bytes_ = (docs.select("_row", F.col("text").cast("binary").alias("_bytes")).join(wanted, F.col("_row") == F.col("_at"))
              .select("key", "content", "n", F.expr(f"substring(_bytes, start + 1, count + {length - 1})").alias("bytes"))
              .dropDuplicates(["key", "content"]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for table in _whole_groups(batches, "key"):
            runs = repeats_between(table["key"].to_numpy(), table["bytes"].combine_chunks(), powers, length)
            size = table["bytes"].combine_chunks()
            rows = [(k, c, 0, len(b) - length) if n > 1 else (k, c, *r)
                    for k, c, n, b, own in zip(table["key"].to_pylist(), table["content"].to_pylist(), table["n"].to_pylist(), size.to_pylist(), runs)
                    for r in ([None] if n > 1 else own)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["key", "content", "first", "last"])

    compared = (bytes_.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "key long, content long, first long, last long")
                .withColumnsRenamed({"key": "_key", "content": "_content"}))
    parts = (met.filter("differ or not several")
             .join(compared, (F.col("key") == F.col("_key")) & (F.col("content") == F.col("_content")))
             .select("_row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")))
    return whole.select("_row", F.col("first").cast("long"), F.col("last").cast("long")).unionByName(parts)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 1 << 20) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes from batches sorted by ``key``, without parting a group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            room = max(1, int(len(batch) * min(1.0, size / max(1, batch.nbytes))))
            held.append(batch.slice(0, room))
            batch = batch.slice(room)
            if sum(b.nbytes for b in held) >= size:
                table = pa.Table.from_batches(held).combine_chunks()
                keys = table[key].to_numpy()
                edge = int(np.searchsorted(keys, keys[-1]))
                if edge:
                    yield table.slice(0, edge)
                    held = table.slice(edge).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _kept(docs: DataFrame, length: int) -> DataFrame:
    """Each row's other columns as ``doc``, what was removed, and the remaining text as ``kept``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("doc"), "text", F.xxhash64("doc_id", "text").alias("_row"))
    spans = (repeated_passages(rows, length).groupBy(F.col("_row").alias("_of"))
             .agg(F.collect_list(F.struct("first", "last")).alias("runs")))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"], batch["runs"]):
                data = np.frombuffer((text.as_py() or "").encode("utf-8"), dtype=np.uint8)
                if not runs.is_valid:
                    out.append((len(data), 0, 0, hashlib.sha256(data).hexdigest(), text.as_py() or ""))
                    continue
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edges, runs.values.field("first").to_numpy(), 1)
                np.add.at(edges, runs.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                out.append((len(data), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()),
                            hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            if out:
                yield pa.RecordBatch.from_arrays([batch["doc"], *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], ["doc", *names])

    kept = rows.join(spans, F.col("_row") == F.col("_of"), "left").select("doc", "text", "runs")
    return kept.mapInArrow(cut, f"doc {kept.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, "
                                "kept_sha256 string, kept string")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What remains without every byte of a passage of ``length`` bytes that also starts anywhere else, in any document or the same one.

    ``docs`` needs ``doc_id`` and ``text``.  All copies go, the first one too; passages are judged on the texts as given and never
    run from one document into the next.  Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs of removed bytes) and ``kept_sha256`` of the remaining bytes joined.  A null text is empty.  Repeated rows are
    copies of each other.
    """
    return _kept(docs.select("doc_id", "text"), length).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with all its columns, ``text`` holding what ``remove_repeats`` leaves of it.

    The bytes of a character cut in two are left out.  A text that repeats throughout becomes empty, and so does a null one.
    """
    return _kept(docs, length).select(*[F.col("kept").alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
