"""Which tokens of two tokenizers cover the same bytes of a text.

A document's two token streams are merged in lockstep with those of its whole batch: a state vector holds every document's place in
both streams, each step moves all of them past the token that ends first, and finished documents leave the vector.  Long documents
take part in several stretches at once.  Where two tokens end at the same byte, the streams are cut; the tokens between two cuts are linked, each of one side with each of the other.

How often a pair of ids is linked is counted over the corpus.  Documents stay together in chunks of a few megabytes, each with the list of
its different pairs, so a pair is sent once for each chunk and not once for each document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.textbytes import pieces
from postlens.session import new_output_dir

CHUNK_BYTES = 1 << 20
STRETCH = 1 << 11
_PAIR = 1 << 32


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: printable Latin-1 for itself, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{chr(b): b for b in shown}, **{chr(0x100 + i): b for i, b in enumerate(hidden)}}


class Vocabulary:
    """The bytes of each token and its id in writing."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
        self.size = np.array([len(t) for t in self.bytes], dtype=np.int64)
        self.written = {mark: np.array([f"{i}{mark}" for i in range(len(self.bytes))], dtype=object) for mark in ",|;"}


class BytePairs:
    """A byte-level tokenizer, from the content of its file; special tokens in a text are plain text.

    Its ids count up in the order of its merges, so tiktoken, which is several times as fast, gives the same ids.
    """

    #: How texts are cut into words before merging.
    WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, spec: str) -> None:
        from tiktoken import Encoding
        file, byte = json.loads(spec), printable_bytes()
        special = {token["id"] for token in file["added_tokens"]}
        tokens = {i: bytes(byte[c] for c in token) for token, i in file["model"]["vocab"].items() if i not in special}
        self.tokenizer = Encoding("bytes", pat_str=self.WORDS, mergeable_ranks={t: i for i, t in tokens.items()}, special_tokens={})
        self.vocabulary = Vocabulary(tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode_ordinary(" " + t) for t in texts]


class Pieces:
    """A sentencepiece tokenizer, from the content of its file; it puts a space before the text by itself."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        self.tokenizer = SentencePieceProcessor(model_proto=model)
        names = {i: self.tokenizer.id_to_piece(i) for i in range(self.tokenizer.get_piece_size())}
        self.vocabulary = Vocabulary({i: bytes([int(name[3:5], 16)]) if self.tokenizer.is_byte(i) else name.replace("▁", " ").encode()
                                      for i, name in names.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


def stretches(ends_a: np.ndarray, ends_b: np.ndarray, begin_a: np.ndarray, begin_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to start in both streams: at each document, and within long ones at the first cut after every ``STRETCH`` bytes."""
    place = np.arange(STRETCH, ends_a[-1], STRETCH) if len(ends_a) else np.zeros(0, dtype=np.int64)
    a, b = np.searchsorted(ends_a, place), np.searchsorted(ends_b, place)
    while len(open_ := np.flatnonzero(ends_a[a] != ends_b[b])):
        end_a, end_b = ends_a[a[open_]], ends_b[b[open_]]
        a[open_] += end_a < end_b
        b[open_] += end_b < end_a
    a, first = np.unique(np.append(begin_a, a + 1), return_index=True)
    return a, np.append(begin_b, b + 1)[first]


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, begin_a: np.ndarray, begin_b: np.ndarray) -> np.ndarray:
    """The groups of tokens between two cuts, in order: start and end among A's tokens, start and end among B's.

    ``ends_a`` and ``ends_b`` say where all tokens of the batch end, in bytes from its start; ``begin_a`` and ``begin_b`` are the places of the
    documents' first tokens, and the number of tokens.
    """
    a, b = stretches(ends_a, ends_b, begin_a, begin_b)
    a, b, last = a[:-1], b[:-1], a[1:]
    from_a, from_b = a, b
    cuts = [np.zeros((4, 0), dtype=np.int64)]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        cut = end_a == end_b
        cuts.append(np.stack([from_a, a, from_b, b])[:, cut])
        from_a, from_b = np.where(cut, a, from_a), np.where(cut, b, from_b)
        left = a < last
        if not left.all():
            a, b, last, from_a, from_b = (x[left] for x in (a, b, last, from_a, from_b))
    found = np.concatenate(cuts, axis=1)
    return found[:, np.argsort(found[0], kind="stable")]


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given sizes, the run of each element and its place in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def aligned(texts: list[str | None], first: BytePairs, second: Pieces) -> dict[str, object]:
    """Token and group counts of each text, its groups in writing as a hash, and its links as pairs of ids.

    ``pairs`` holds the different pairs of all texts and ``seen`` how many texts link each.  ``held`` has the pairs of each text as
    positions in that list, text after text; ``times`` says how often a text links each, ``kinds`` how many a text has.
    """
    sides = []
    given = [t or "" for t in texts]
    coded = [(tokens, side.vocabulary) for side in (first, second) for tokens in [side.encode(given)]]
    # byte-level tokens always give back the bytes they were made from; pieces may not
    same = [bool(t) and b"".join(map(second.vocabulary.bytes.__getitem__, tokens)) == (" " + t).encode() for t, tokens in zip(given, coded[1][0])]
    for tokens, words in coded:
        count = np.array([len(t) if ok else 0 for t, ok in zip(tokens, same)], dtype=np.int64)
        ids = np.fromiter(chain.from_iterable(compress(tokens, same)), dtype=np.int64, count=int(count.sum()))
        sides.append((ids, np.cumsum(words.size[ids]), np.append(0, np.cumsum(count)), count))
    (ids_a, ends_a, begin_a, n_a), (ids_b, ends_b, begin_b, n_b) = sides
    a0, a1, b0, b1 = lockstep(ends_a, ends_b, begin_a, begin_b)
    doc = np.searchsorted(begin_a, a0, side="right") - 1

    # written group by group: A's ids, a bar, B's ids, a semicolon
    size_a, size_b = a1 - a0, b1 - b0
    (group_a, place_a), (group_b, place_b) = spread(size_a), spread(size_b)
    text = np.empty(len(ids_a) + len(ids_b), dtype=object)
    for ids, group, at, last, marks, words in (
            (ids_a, group_a, a0[group_a] + b0[group_a] + place_a, size_a, ",|", coded[0][1]),
            (ids_b, group_b, a1[group_b] + b0[group_b] + place_b, size_b, ",;", coded[1][1])):
        text[at] = words.written[","][ids]
        ends = np.cumsum(last) - 1
        text[at[ends]] = words.written[marks[1]][ids[ends]]
    begin = begin_a + begin_b
    hashes = [hashlib.sha256("".join(text[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(begin, begin[1:])]

    pair, place = spread(size_a * size_b)
    link = ids_a[a0[pair] + place // size_b[pair]] * _PAIR + ids_b[b0[pair] + place % size_b[pair]]
    pairs, number = np.unique(link, return_inverse=True)
    held, times = np.unique(doc[pair] * max(1, len(pairs)) + number, return_counts=True)
    owner, held = np.divmod(held, max(1, len(pairs)))
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(doc, minlength=len(texts)), "n_links": np.bincount(doc, weights=size_a * size_b, minlength=len(texts)),
            "groups_sha256": hashes, "pairs": pairs, "seen": np.bincount(held, minlength=len(pairs)), "held": held, "times": times,
            "kinds": np.bincount(owner, minlength=len(texts))}


_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "kinds")
_CHUNK = ("chunk long, ids array<long>, groups_sha256 array<string>, " + ", ".join(f"{c} array<long>" for c in _COUNTS)
          + ", pairs array<long>, seen array<int>, held binary, times binary")


def _chunks(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """One row for each chunk of documents, stored: what ``aligned`` gives, with the ids of the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = BytePairs(spec), Pieces(model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in pieces(batch, "text", CHUNK_BYTES):
                found = aligned(part["text"].to_pylist(), *tokenizers)
                columns = {"chunk": pa.array([number]), "ids": pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                           "groups_sha256": pa.array([found["groups_sha256"]], pa.list_(pa.string()))}
                columns |= {c: pa.array([found[c].astype(np.int64)], pa.list_(pa.int64())) for c in (*_COUNTS, "pairs")}
                columns |= {"seen": pa.array([found["seen"].astype(np.int32)], pa.list_(pa.int32()))}
                columns |= {c: pa.array([found[c].astype(np.int32).tobytes()], pa.binary()) for c in ("held", "times")}
                yield pa.RecordBatch.from_pydict(columns)
                number += 1

    path = new_output_dir(docs.sparkSession, "alignment")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _CHUNK).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def align_tokens(docs: DataFrame, spec: str, model: bytes) -> DataFrame:
    """Align the tokens of every whole text under two tokenizers, and weigh its links by the corpus.

    ``docs`` needs ``doc_id`` and ``text``; ``spec`` is the content of a byte-level tokenizer's file (A), ``model`` that of a sentencepiece
    model (B).  Both read the text with a space before it.  Returns one row per input row, repeated ones included: ``doc_id``, ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (runs of tokens between bytes where both sides end a token), ``n_links`` (pairs of tokens in one group),
    ``n_best`` (links whose pair of ids no other pair with the same A id beats, ties included), ``count_sum`` (documents that link the pair,
    summed over links) and ``groups_sha256`` of the groups in writing, ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or come out of a tokenizer
    with other bytes have no tokens: their counts are 0 and the hash is ''.
    """
    chunks = _chunks(docs, spec, model)
    seen = chunks.select(F.explode(F.arrays_zip("pairs", "seen")).alias("s")).groupBy(F.col("s.pairs").alias("pair")).agg(F.sum("s.seen").alias("count"))
    path = new_output_dir(docs.sparkSession, "alignment")
    seen.write.parquet(path)
    seen = docs.sparkSession.read.parquet(path)
    side = F.shiftright("pair", 32)
    # at most one row for each id of the first vocabulary
    best = seen.groupBy(side.alias("a")).agg(F.max("count").alias("most"))
    known = seen.join(F.broadcast(best), side == F.col("a")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    told = (chunks.select(F.col("chunk").alias("_chunk"), F.posexplode("pairs").alias("at", "_pair")).join(known, F.col("_pair") == F.col("pair"))
            .groupBy("_chunk").agg(F.collect_list(F.struct("at", "count", "best")).alias("told")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i] for name in batch.schema.names}
                told = row["told"].values
                count = np.zeros((2, len(told) if told is not None else 0), dtype=np.int64)
                if told is not None:
                    count[:, told.field("at").to_numpy()] = told.field("count").to_numpy(), told.field("best").to_numpy(zero_copy_only=False)
                held, times = (np.frombuffer(row[c].as_py(), dtype=np.int32) for c in ("held", "times"))
                doc = np.repeat(np.arange(len(row["ids"])), row["kinds"].values.to_numpy())
                count_sum, n_best = np.zeros((2, len(row["ids"])), dtype=np.int64)
                np.add.at(count_sum, doc, count[0][held] * times)
                np.add.at(n_best, doc, count[1][held] * times)
                yield pa.RecordBatch.from_arrays([row["ids"].values, *(row[c].values for c in _COUNTS[:4]), pa.array(n_best), pa.array(count_sum),
                                                  row["groups_sha256"].values], ["doc_id", *_COUNTS[:4], "n_best", "count_sum", "groups_sha256"])

    return (chunks.drop("pairs", "seen").join(told, F.col("chunk") == F.col("_chunk"), "left").drop("_chunk")
            .mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
