"""Token ids of a corpus as directly addressable codes.

An id is split into chunks of eight bits.  Level 1 holds the lowest chunk of every id, level 2 the next
chunk of those ids that have one, and so on; a bitmap per level marks the ids that go on, and a
rank directory counts the marks before every 512th position.  Any token is found by one rank per
level, without decoding what lies before it.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postlens.llm.textbytes import LOWER, Hashed, Powers, flat, pieces, words
from postlens.session import new_output_dir

SEGMENT_BYTES = 1 << 20
#: Words encoded in one call: the library's result for a word takes about a kilobyte.
LEARN_WORDS = 10_000
KNOWN_WORDS = 1_000_000
END_ID = 2
_MAGIC = b"DAC1"
_BLOCK = 512
_PLAIN = "abcdefghijklmnopqrstuvwxyz"
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = True
#: Marks that always part from a letter beside them; apostrophes and the marks of special tokens may not.
_MARK = np.zeros(256, dtype=bool)
_MARK[[ord(c) for c in ".,;:!?*#$%&()-+=/"]] = True


def _ragged(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Positions ``start[i] .. start[i] + size[i] - 1`` of all i, one after the other."""
    before = np.cumsum(size) - size
    return np.repeat(start - before, size) + np.arange(int(size.sum()))


class WordTable:
    """Ids of the words met so far, kept as arrays: about 20 bytes a word.

    White space always separates tokens in the vocabularies meant here, so a text's ids are
    those of its words.  Each new word is encoded once by the tokenizers library.
    """

    def __init__(self, spec: str) -> None:
        # Spark already runs a task per core; threads of the library's own would each keep memory
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model if self._keeps_plain_words() else None
        self.powers = Powers()
        self._clear()

    def _keeps_plain_words(self) -> bool:
        """Whether a word of the letters a to z reaches the tokenizer's model as it is."""
        normal, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        return ((normal is None or normal.normalize_str(_PLAIN) == _PLAIN)
                and (cut is None or [part for part, _ in cut.pre_tokenize_str(_PLAIN)] == [_PLAIN])
                and not any(t.content.isalpha() for t in self.tokenizer.get_added_tokens_decoder().values()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        """Ids of each word.  Plain ones go straight to the model, which takes a fifth of the time of a whole encoding."""
        found = [[t.id for t in self.model.tokenize(x)] if self.model and x.isascii() and x.isalpha() and x.islower() else None
                 for x in texts]
        rest = [x for x, ids in zip(texts, found) if ids is None]
        others = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [next(others).ids if ids is None else ids for ids in found]

    def _clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.start = self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, keys: np.ndarray, texts: Iterator[str]) -> None:
        sizes, parts = [], []
        for some in iter(lambda: list(islice(texts, LEARN_WORDS)), []):
            found = self._ids(some)
            sizes.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
            parts.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes[-1].sum())))
        size, ids = np.concatenate(sizes), np.concatenate(parts)
        if len(self.keys) > KNOWN_WORDS:
            self._clear()
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.keys, self.ids = keys[order], np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the n+1 offsets of the texts in it."""
        if b"<|" not in data.tobytes():  # a special token in capitals is plain text; leave such batches as they are
            data = LOWER[data]
        start, end, _ = words(data, offsets)
        # words with and without marks around them share their letters
        cut = 1 + np.flatnonzero((_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _LETTER[data[1:]]))
        cut = cut[~np.isin(cut, offsets)]
        start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
        before = np.searchsorted(start, offsets)
        keys = Hashed(data, self.powers).spans(start, end)
        own, first, which = np.unique(keys, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, own)
        new = np.ones(len(own), dtype=bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != own[inside]
        if new.any():
            # forget at most between batches, so that all words of this one are known below
            if len(self.keys) > KNOWN_WORDS:
                new[:] = True
            raw = data.tobytes()
            self._learn(own[new], (raw[a:b].decode("utf-8") for a, b in zip(start[first[new]], end[first[new]])))
            at = np.searchsorted(self.keys, own)
        rows = at[which]
        size = self.size[rows]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.ids[_ragged(self.start[rows], size)], total[before]


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable code of non-negative ids below 2**32."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        marks = np.concatenate([[0], np.cumsum(more, dtype=np.uint32)])[:-1:_BLOCK].astype("<u4")
        levels.append(struct.pack("<III", len(rest), len(bits), len(marks)) + marks.tobytes() + bits.tobytes()
                      + rest.astype(np.uint8).tobytes())
        rest = rest[more] >> np.uint32(8)
    return _MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class Packed:
    """Random access to the ids of a code made by ``pack``."""

    def __init__(self, code: bytes) -> None:
        if code[:4] != _MAGIC:
            raise ValueError("not a token code")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", code, 4)[0]):
            count, bits, marks = struct.unpack_from("<III", code, at)
            at += 12
            directory = np.frombuffer(code, "<u4", marks, at)
            bitmap = np.frombuffer(code, np.uint8, bits, at + 4 * marks)
            chunks = np.frombuffer(code, np.uint8, count, at + 4 * marks + bits)
            self.levels.append((directory, bitmap, chunks))
            at += 4 * marks + bits + count

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def _rank(self, level: int, position: int) -> int:
        """Marks before a position: those before its block, and those within."""
        directory, bitmap, chunks = self.levels[level]
        if not len(chunks):
            return 0
        block = min(position // _BLOCK, len(directory) - 1)
        within = np.unpackbits(bitmap[block * _BLOCK // 8:(position + 7) // 8], count=position - block * _BLOCK,
                               bitorder="little")
        return int(directory[block]) + int(within.sum())

    def slice(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids at positions ``start`` to ``end - 1``."""
        _, bitmap, chunks = self.levels[level]
        out = chunks[start:end].astype(np.uint32)
        if start < end and level + 1 < len(self.levels):
            low = start // 8
            more = np.unpackbits(bitmap[low:(end + 7) // 8], bitorder="little")[start - 8 * low:end - 8 * low].astype(bool)
            out[more] |= self.slice(self._rank(level, start), self._rank(level, end), level + 1) << np.uint32(8)
        return out

    def __getitem__(self, position: int) -> int:
        return int(self.slice(position, position + 1)[0])


def write_tokens(docs: DataFrame, spec: str, path: str | None = None, end_id: int = END_ID) -> str:
    """Encode all texts and write their ids as token segments in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; rows that share a ``doc_id`` follow each other by text.  Each
    document ends with ``end_id``; a null or empty text is that id alone.  A segment is one row: its
    ``shard`` and place in the shard, the ids' code, and the documents with the end of each.  Spark's
    writer makes the files visible together when all are complete.  Returns the folder (by default
    a new one in the shared work folder).
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, before, place = WordTable(sent.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for part in pieces(batch, "text", SEGMENT_BYTES):
                ids, offsets = table.encode(*flat(part["text"]))
                ids = np.insert(ids, offsets[1:], end_id)
                ends = offsets[1:] + np.arange(1, len(part) + 1)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "place": pa.array([place], pa.int32()),
                    "before": pa.array([before], pa.int64()), "tokens": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "ends": pa.array([ends], pa.list_(pa.int64())), "code": pa.array([pack(ids)], pa.binary())})
                before, place = before + len(ids), place + 1

    path = path or new_output_dir(spark, "tokens")
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(run, "shard int, place int, before long, tokens long, doc_ids array<long>, ends array<long>, code binary")
         .write.parquet(path))
    return path


def read_tokens(segments: DataFrame, with_ids: bool = False) -> DataFrame:
    """Read token segments back: one row per document, in no order.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, the
    checksum of the ids as little-endian 32-bit integers; ``with_ids`` adds the ids.
    """
    shards = segments.groupBy("shard").agg(F.sum("tokens").alias("_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                code, ends = Packed(row["code"]), row["ends"]
                starts = [0, *ends[:-1]]
                found = [code.slice(a, b).astype("<u4") for a, b in zip(starts, ends)]
                columns = {"doc_id": pa.array(row["doc_ids"], pa.int64()),
                           "start": pa.array([row["first"] + a for a in starts], pa.int64()),
                           "n_tokens": pa.array(map(len, found), pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in found], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int64) for x in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")
    return (segments.join(shards, "shard")
            .select((F.col("before") + F.col("_earlier")).alias("first"), "doc_ids", "ends", "code")
            .mapInArrow(run, schema))
