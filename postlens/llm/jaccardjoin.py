"""Exact join of near copies by the Jaccard similarity of their word shingles.

Two sets with a similarity of 0.9 differ in at most a ninth of the smaller one's elements.  Cut the space of
shingle hashes into one part more than that, and at least one part is the same in both sets.  So each
set gives a signature per part, and sets that are alike enough always share one, while unrelated texts
hardly ever do, however many common phrases they hold.

At lower similarities such parts hold few shingles, and many are empty.  There each set gives a signature for every two
shingles that are neighbours in the order of their hashes, up to the place where similar sets must have shared one, and
a parity bitmap of its shingles tells most unrelated sets apart before their shingles are read.

The sets that share a signature are compared in a signature
tree: its nodes hold the OR of their sets' token bitmaps and their range of sizes, and a traversal of the tree
against itself leaves out pairs of nodes that cannot overlap enough or are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.textbytes import LOWER, Hashed, Powers, flat, mix, pieces, words
from postlens.operators.components import connected_components
from postlens.session import new_output_dir

SHINGLE = 3
PERCENT = 90
#: Sets that one task compares with each other; larger groups are cut into blocks, and all pairs of blocks compared.
BLOCK_SETS = 1_000
#: Where parts of the hash space hold too few shingles.  From a half down, similar sets need not share neighbours.
BY_NEIGHBOURS = range(51, 90)


def shingle_sets(texts: pa.Array, powers: Powers, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; all words as one shingle if there are fewer than ``width``."""
    data, offsets = flat(texts)
    data = LOWER[data]
    start, end, before = words(data, offsets)
    word = mix(Hashed(data, powers).spans(start, end)) if len(start) else np.zeros(0, dtype=np.uint64)
    joined = np.zeros(max(0, len(word) - width + 1), dtype=np.uint64)
    for k in range(width):
        joined = mix(joined + word[k:len(word) - width + 1 + k] + np.uint64(k + 1))
    for a, b in zip(before[:-1], before[1:]):
        if b - a >= width:
            yield np.unique(joined[a:b - width + 1])
        elif b > a:
            whole = np.uint64(b - a) * np.ones(1, dtype=np.uint64)
            for w in word[a:b]:
                whole = mix(whole + w)
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)


class Levels:
    """Classes of set sizes.  Similar sets are in the same class or in neighbouring ones."""

    def __init__(self, percent: int) -> None:
        self.percent, self.bounds = percent, [1]

    def parts(self, level: int) -> int:
        """Into how many parts hashes are cut for pairs whose smaller set is in this class."""
        largest = self.bounds[level + 1] - 1
        return largest * (100 - self.percent) // self.percent + 1

    def of(self, size: int) -> list[int]:
        """The classes in which a set gives signatures: its own, and the one below for smaller partners."""
        while self.bounds[-2 if len(self.bounds) > 1 else -1] <= size:
            self.bounds.append(max(self.bounds[-1] + 1, ceil(self.bounds[-1] * 100 / self.percent)))
        own = int(np.searchsorted(self.bounds, size, side="right")) - 1
        return [level for level in (own - 1, own) if level >= 0]


def signatures(hashes: np.ndarray, levels: Levels) -> np.ndarray:
    """One hash per part of the hash space and class; sets that are alike enough share at least one."""
    out = []
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes + np.uint64(7)))])
    for level in levels.of(len(hashes)):
        parts = levels.parts(level)
        if parts > 1:  # with one part, only equal sets can match
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
            at = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
            place = np.arange(parts, dtype=np.uint64) + np.uint64(level << 32)
            out.append(mix((sums[at[1:]] - sums[at[:-1]]) ^ mix(place + np.uint64(1))))
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def neighbour_signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One hash per two neighbours in the sorted set; sets that are alike enough share at least one.

    Each element that only one of two sets has parts at most one pair of neighbours that both have.  With an end mark as the last
    neighbour, similar sets have more common elements than others, so a pair is left.  Before the first one left there are at most
    ``2 * (100 - percent)`` percent of the set's elements: half of them its own, the other half common ones with parted neighbours.
    """
    if len(hashes) * (100 - percent) < percent:  # only equal sets can match
        return np.zeros(0, dtype=np.uint64)
    first = min(len(hashes), 2 * (100 - percent) * len(hashes) // 100 + 1)
    marked = mix(np.append(hashes[:first + 1], np.uint64(1)) + np.uint64(7))
    return mix(mix(marked[:first]) + marked[1:first + 1])


def parities(hashes: np.ndarray) -> bytes:
    """A bitmap with at least one bit per element; each element turns one bit over."""
    size = max(8, 1 << (len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size).astype(np.uint8) & 1).tobytes()


def maybe_similar(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """A component number for each set; similar sets always have the same, unrelated ones hardly ever.

    Sets differ in at least as many elements as their bitmaps do in bits.
    """
    component = np.arange(len(sizes))
    width = np.array(list(map(len, bitmaps)))
    for short in np.unique(width):  # similar sets have bitmaps of the same length or of twice that
        near = np.flatnonzero((width == short) | (width == 2 * short))
        bits = np.stack([np.frombuffer(bitmaps[i], dtype=np.uint8).reshape(-1, short) for i in near if width[i] == short])[:, 0]
        folded = np.zeros((len(near), short), dtype=np.uint8)
        folded[width[near] == short] = bits
        for k in np.flatnonzero(width[near] > short):
            folded[k] = np.bitwise_xor.reduce(np.frombuffer(bitmaps[near[k]], dtype=np.uint8).reshape(2, short))
        for k in np.flatnonzero(width[near] == short):
            i = near[k]
            fits = (100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])) & (component[near] != component[i])
            if fits.any():
                other = near[fits]
                apart = np.bitwise_count(folded[fits] ^ folded[k]).sum(axis=1, dtype=np.int64)
                other = other[(100 + percent) * apart <= (100 - percent) * (sizes[other] + sizes[i])]
                component[np.isin(component, component[other])] = component[i]
    return component


class SignatureTree:
    """Links sets until all that are connected by similarity are in one component.

    Tokens are numbered within the group, so bitmaps have no collisions and the overlap of two sets is the count of
    their common bits.
    """

    def __init__(self, sets: list[np.ndarray], percent: int = PERCENT) -> None:
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][:1].tolist()))
        self.order, self.percent = order, percent
        self.sizes = [len(sets[i]) for i in order]
        tokens = np.unique(np.concatenate(sets))
        self.bits = []
        for i in order:
            marks = np.zeros(len(tokens), dtype=bool)
            marks[np.searchsorted(tokens, sets[i])] = True
            self.bits.append(int.from_bytes(np.packbits(marks).tobytes(), "big"))
        self.component = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []
        self.nodes: dict[tuple[int, int], int] = {}
        self._combine(0, len(sets))

    def _combine(self, low: int, high: int) -> int:
        if high - low == 1:
            found = self.bits[low]
        else:
            middle = (low + high) // 2
            found = self._combine(low, middle) | self._combine(middle, high)
        self.nodes[low, high] = found
        return found

    def join(self) -> list[tuple[int, int]]:
        """Links that connect each component, as positions in the list of sets."""
        stack = [(0, len(self.order), 0, len(self.order))]
        while stack:
            a, b, c, d = stack.pop()
            if (a, b) == (c, d):
                if b - a > 1:  # both halves first: afterwards one link joins them
                    m = (a + b) // 2
                    stack += [(a, m, m, b), (m, b, m, b), (a, m, a, m)]
                continue
            # sizes ascend, so the first node's largest set and the second's smallest are the closest
            if 100 * self.sizes[b - 1] < self.percent * self.sizes[c]:
                continue
            # at least this many common tokens are needed by the smallest sets of both
            common = (self.nodes[a, b] & self.nodes[c, d]).bit_count()
            if (100 + self.percent) * common < self.percent * (self.sizes[a] + self.sizes[c]):
                continue
            first = self.component[a]
            if (self.component[a:b] == first).all() and (self.component[c:d] == first).all():
                continue
            if b - a == d - c == 1:
                self.component[self.component == self.component[c]] = first
                self.links.append((self.order[a], self.order[c]))
            elif b - a >= d - c:
                m = (a + b) // 2
                stack += [(a, m, c, d), (m, b, c, d)]
            else:
                m = (c + d) // 2
                stack += [(a, b, m, d), (a, b, c, m)]
        return self.links


def _stored(df: DataFrame) -> DataFrame:
    path = new_output_dir(df.sparkSession, "shingles")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _short(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to tell the shingles of two texts apart."""
    return (hashes >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(code: bytes) -> np.ndarray:
    out = np.zeros((len(code) // 6, 8), dtype=np.uint8)
    out[:, :6] = np.frombuffer(code, dtype=np.uint8).reshape(-1, 6)
    return np.unique(out.view(np.uint64).ravel())


def compared(members: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar sets within each group of ``members``, which has ``group`` and ``set``."""
    sizes = (members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
             .withColumnRenamed("group", "_group"))
    own = F.pmod(F.xxhash64("set", F.lit(1)), F.col("blocks")).cast("int")
    tasks = (members.join(sizes, F.col("group") == F.col("_group")).withColumn("own", own)
             .select("set", "group", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.col("set").alias("_set"), F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("task")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, found in _likely_groups(_groups(batches), percent):
            if links := SignatureTree(found, percent).join():
                yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in side], pa.int64()) for side in zip(*links)], ["a", "b"])

    return (shingles.join(tasks, F.col("set") == F.col("_set")).select("task", "set", "shingles")
            .repartition("task").sortWithinPartitions("task", "set").mapInArrow(compare, "a long, b long"))


def likely(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``members`` with groups cut into sets that may be similar by their parities; groups of more than a block stay as they are."""
    bitmaps = sets.groupBy(F.col("set").alias("_set")).agg(F.min("parities").alias("parities"), F.min("n_shingles").alias("size"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "group"):
            keys = rows["set"].to_numpy()
            component = maybe_similar(rows["size"].to_numpy(), rows["parities"].to_pylist(), percent)
            found, at, n = np.unique(component, return_inverse=True, return_counts=True)
            names = np.zeros(len(found), dtype=np.uint64)  # the same for the same sets, whatever brought them together
            np.add.at(names, at, mix(keys.view(np.uint64) + np.uint64(3)))
            if (kept := n[at] > 1).any():
                yield pa.RecordBatch.from_arrays([pa.array(mix(names)[at][kept].view(np.int64)), pa.array(keys[kept])], ["group", "set"])

    small = members.filter(F.col("n") <= BLOCK_SETS).join(bitmaps, F.col("set") == F.col("_set")).select("group", "set", "size", "parities")
    return (small.repartition("group").sortWithinPartitions("group", "set").mapInArrow(cut, "group long, set long").distinct()
            .unionByName(members.filter(F.col("n") > BLOCK_SETS).select("group", "set")))


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of ``column``, from batches sorted by it."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        value = rows[column].to_numpy()
        edges = [0, *(np.flatnonzero(value[1:] != value[:-1]) + 1).tolist()]
        for a, b in zip(edges, edges[1:]):
            yield rows.slice(a, b - a)
        rest = rows.slice(edges[-1])
    if rest is not None:
        yield rest


def similar_links(docs: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between different sets, enough to connect all that similarity connects, as ``(a, b)`` of set keys."""
    given = sets.select("set", F.explode("signatures").alias("signature"))
    shared = (given.groupBy("signature").agg(F.min("set").alias("a"), F.max("set").alias("b"))
              .filter("a != b").select(F.col("signature").alias("_s")))
    met = _stored(given.join(shared, F.col("signature") == F.col("_s")).select("signature", "set").distinct())
    # many signatures bring the same sets together; one of each such group is enough
    groups = (met.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("who"))
              .groupBy("n", "who").agg(F.min("signature").alias("group")))
    members = met.join(groups, F.col("signature") == F.col("group")).select("group", "set", "n")
    members = _stored(likely(members, sets, percent) if percent in BY_NEIGHBOURS else members)

    first = sets.groupBy("set").agg(F.min(F.struct("doc_id", "_text")).alias("at"))
    wanted = (members.select("set").distinct().join(first, "set")
              .select("set", F.col("at.doc_id").alias("_id"), F.col("at._text").alias("_t")))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_t"))).select("set", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in pieces(batch, "text"):
                found = [_short(s) for s in shingle_sets(part["text"], powers, width)]
                yield pa.RecordBatch.from_arrays([part["set"], pa.array(found, pa.binary())], ["set", "shingles"])

    shingles = _stored(texts.mapInArrow(read, "set long, shingles binary"))
    # Sets that hang together by any signatures are mostly one family of copies.  Comparing the family at once moves each
    # set once for each block of it, comparing group by group once for each group; each family goes the shorter way.
    hubs = members.groupBy("group").agg(F.min("set").alias("a")).withColumnRenamed("group", "_group")
    families = connected_components(members.join(hubs, F.col("group") == F.col("_group")).select("a", F.col("set").alias("b")))
    labelled = members.join(families, F.col("set") == F.col("v")).select("group", "set", "label")
    size = F.count_distinct("set")
    shorter = (labelled.groupBy("label").agg((size * F.ceil(size / BLOCK_SETS) <= F.count(F.lit(1))).alias("at_once"))
               .withColumnRenamed("label", "_label"))
    dealt = (labelled.join(shorter, F.col("label") == F.col("_label"))
             .select(F.when(F.col("at_once"), F.col("label")).otherwise(F.col("group")).alias("group"), "set").distinct())
    return compared(dealt, shingles, percent)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Set keys and shingles of each task's sets, from batches sorted by task; repeated sets once."""
    task, found = None, {}
    for batch in batches:
        for row, key, shingles in zip(batch["task"].to_pylist(), batch["set"].to_pylist(), batch["shingles"]):
            if row != task:
                if len(found) > 1:
                    yield list(found), list(found.values())
                task, found = row, {}
            found[key] = _long(shingles.as_py())
    if len(found) > 1:
        yield list(found), list(found.values())


def _likely_groups(groups: Iterator[tuple[list[int], list[np.ndarray]]], percent: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Groups cut into sets that may be similar, so that no tree spans unlike sets, which have few tokens in common."""
    for keys, found in groups:
        component = maybe_similar(np.array(list(map(len, found))), [parities(s >> np.uint64(16)) for s in found], percent)
        order = np.argsort(component, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            if len(part) > 1:
                yield [keys[i] for i in part], [found[i] for i in part]


def _labelled(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """``doc_id``, ``_text``, ``n_shingles`` and ``label`` of each row; near copies have the same label, texts without words none."""
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, levels, seen = Powers(), Levels(percent), {None}
        by_neighbours = percent in BY_NEIGHBOURS
        for batch in batches:
            for part in pieces(batch, "text"):
                found = list(shingle_sets(part["text"], powers, width))
                keys = [int(mix(np.array([mix(s).sum() + np.uint64(len(s))], dtype=np.uint64)).view(np.int64)[0]) if len(s) else None for s in found]
                # one row of each set is enough to find its partners
                new = [key not in seen and not seen.add(key) for key in keys]
                given = [(neighbour_signatures(s, percent) if by_neighbours else signatures(s, levels)).view(np.int64) if first else []
                         for s, first in zip(found, new)]
                bitmaps = [parities(s) if by_neighbours and first else None for s, first in zip(found, new)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["_text"], pa.array(map(len, found), pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(given, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                    ["doc_id", "_text", "n_shingles", "set", "signatures", "parities"])

    path = new_output_dir(spark, "shingles")
    (docs.mapInArrow(run, "doc_id long, _text long, n_shingles long, set long, signatures array<long>, parities binary")
     .write.parquet(path))
    sets = spark.read.parquet(path)
    labels = connected_components(similar_links(docs, sets.filter("set is not null"), percent, width))
    return (sets.select("doc_id", "_text", "n_shingles", "set").join(labels, F.col("set") == F.col("v"), "left")
            .select("doc_id", "_text", "n_shingles", F.coalesce("label", "set").alias("label")))


def near_copies(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100, directly or in steps.

    ``docs`` needs ``doc_id`` and ``text``.  Words are runs without ASCII white space, A-Z in lower case; a set holds the distinct
    runs of ``width`` words, or all words as one if there are fewer.  Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of its group.  Texts that are null or have no word are groups of their own.
    """
    grouped = _labelled(docs.select("doc_id", "text", F.xxhash64("text").alias("_text")), percent, width).drop("_text")
    first = grouped.filter("label is not null").groupBy(F.col("label").alias("_label")).agg(F.min("doc_id").alias("_first"))
    return (grouped.join(first, F.col("label") == F.col("_label"), "left")
            .select("doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id")))


def one_per_group(docs: DataFrame, percent: int = PERCENT, width: int = SHINGLE) -> DataFrame:
    """``docs`` with all its columns, but of each group of near copies only one row: the one with the smallest ``doc_id``.

    Groups are made by text alone, so different texts stay whether they share a ``doc_id`` or have none, and so does every row
    without a word.
    """
    with_words = F.coalesce(F.col("text").rlike(r"[^\x09-\x0d ]"), F.lit(False))
    worded = docs.filter(with_words)
    labels = _labelled(worded.select("doc_id", "text", F.xxhash64("text").alias("_text")), percent, width)
    first = (labels.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_text")).alias("at"))
             .select(F.col("at.doc_id").alias("_first"), F.col("at._text").alias("_first_text")))
    kept = (worded.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
            .join(first, F.col("_id").eqNullSafe(F.col("_first")) & (F.col("_text") == F.col("_first_text")), "left_semi")
            .dropDuplicates(["_id", "_text"]).select("doc.*"))
    return kept.unionByName(docs.filter(~with_words))
