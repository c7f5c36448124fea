"""Quality classifier: a small convolutional network over bytes, in numpy.

Learned filters slide over the bytes of the whole document.  Chunks of 512 bytes, each overlapping half of the
next, keep every filter's largest response; the document's score combines the mean of these
over its chunks by a logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.classifying import fold, training_sample
from postlens.llm.textbytes import flat, pieces

FILTERS = 8
WIDTH = 5
HALF = 256
PIECE_BYTES = 1 << 16
SAMPLE_ROWS = 3_000
ACCEPT = 0.7


class ByteNet:
    """``score = sigmoid(out . mean over chunks(relu(max over positions(filters))) + bias)``."""

    def __init__(self, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        self.taps = draw.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.shift = np.zeros(FILTERS, dtype=np.float32)
        self.out = draw.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)
        self.pairs: list[np.ndarray] = []

    @staticmethod
    def halves(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all half chunks in the padded bytes, and how many each text has (1 at least)."""
        counts = np.maximum(1, -(-np.diff(offsets) // HALF))
        first = np.repeat(offsets[:-1] + (WIDTH + 1) * np.arange(len(counts)), counts)
        within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        return first + within * HALF, counts

    @staticmethod
    def padded(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The bytes with zeros after each text, so that no filter sees two texts at once."""
        size = np.diff(offsets)
        out = np.zeros(len(data) + (WIDTH + 1) * len(size), dtype=np.uint8)
        out[np.arange(len(data)) + np.repeat((WIDTH + 1) * np.arange(len(size)), size)] = data
        return out

    def freeze(self) -> None:
        """Prepare for scoring: the first four taps become two tables over pairs of bytes."""
        self.pairs = [(self.taps[k][:, None, :] + self.taps[k + 1][None, :, :]).reshape(-1, FILTERS) for k in (0, 2)]

    def responses(self, data: np.ndarray) -> np.ndarray:
        n = len(data) - WIDTH + 1
        if self.pairs:
            pair = data[:-1].astype(np.uint16) << 8 | data[1:]
            total = self.pairs[0].take(pair[:n], axis=0)
            total += self.pairs[1].take(pair[2:n + 2], axis=0)
            total += self.taps[4].take(data[4:], axis=0)
            return total
        total = self.taps[0].take(data[:n], axis=0)
        for k in range(1, WIDTH):
            total += self.taps[k].take(data[k:k + n], axis=0)
        return total

    @staticmethod
    def chunked(halves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk its two halves; a text of one half is one chunk."""
        last = np.cumsum(counts) - 1
        alone = np.zeros(len(halves), dtype=bool)
        alone[last[counts > 1]] = True
        first = np.flatnonzero(~alone)
        second = first + 1
        second[np.isin(first, last)] -= 1
        return first, second

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> tuple:
        text = self.padded(data, offsets)
        starts, counts = self.halves(data, offsets)
        found = self.responses(text)
        most = np.maximum.reduceat(found, starts, axis=0)
        first, second = self.chunked(most, counts)
        chunks = np.maximum(most[first], most[second])
        number = np.maximum(1, counts - 1)
        begin = np.cumsum(number) - number
        return text, starts, found, most, first, second, chunks, number, begin

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if len(offsets) < 2:
            return np.zeros(0)
        *_, chunks, number, begin = self.pooled(data, offsets)
        mean = np.add.reduceat(np.maximum(chunks + self.shift, 0), begin, axis=0) / number[:, None]
        return 1 / (1 + np.exp(-np.clip(mean @ self.out + self.bias[0], -30, 30).astype(np.float64)))

    def learn(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over one batch, in the order of ``parameters``."""
        text, starts, found, most, first, second, chunks, number, begin = self.pooled(data, offsets)
        active = np.maximum(chunks + self.shift, 0)
        mean = np.add.reduceat(active, begin, axis=0) / number[:, None]
        score = 1 / (1 + np.exp(-np.clip(mean @ self.out + self.bias[0], -30, 30)))
        error = ((score - labels) * weights / len(labels)).astype(np.float32)
        back = np.repeat(error / number, number)[:, None] * self.out * (active > 0)
        taps = np.zeros_like(self.taps)
        # only the position that gave a chunk its largest response learns
        half = np.where(most[first] >= most[second], first[:, None], second[:, None])
        ends = np.append(starts[1:], len(found))
        for f in range(FILTERS):
            used = np.unique(half[:, f])
            at = {int(h): int(starts[h] + found[starts[h]:ends[h], f].argmax()) for h in used}
            place = np.array([at[int(h)] for h in half[:, f]])
            for k in range(WIDTH):
                np.add.at(taps[k, :, f], text[place + k], back[:, f])
        return [taps, back.sum(axis=0), mean.T @ error, np.array([error.sum()])]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.taps, self.shift, self.out, self.bias]


def train(sample: Sequence[tuple[str, int]], updates: int = 750, batch: int = 32, rate: float = 0.02,
          seed: int = 3) -> ByteNet:
    """Fit the network by Adam; both labels weigh alike in total, scores are then set to their true share."""
    net, draw = ByteNet(seed), np.random.default_rng(seed)
    if not sample:
        return net
    labels = np.array([label for _, label in sample], dtype=np.float32)
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters]
    step = 0
    while step < updates:
        order = draw.permutation(len(sample))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            step += 1
            grads = net.learn(*flat(pa.array([sample[i][0] for i in rows])), labels[rows], weights[rows])
            now = rate * max(0.02, 1 - step / updates)
            for p, g, (m, v) in zip(net.parameters, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.bias += np.float32(np.log(share / (1 - share)))
    net.freeze()
    return net


def fitted(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, sample_rows: int) -> ByteNet:
    known = labels.filter(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.col("quality").alias("label"))
    return train(training_sample(docs, known, sample_rows))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                  accept: float = ACCEPT, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text for quality.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The network learns
    from at most ``sample_rows`` labelled texts outside the held-out fold.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``accept`` on).  Null texts are
    scored as empty ones.  Without any labels the scores carry no meaning.
    """
    net = fitted(docs, labels, folds, held_out, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(net.score(*flat(part["text"])))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= accept).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   accept: float = ACCEPT, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score by ``score_quality`` is at least ``accept``.

    Null texts are judged as empty ones, repeated rows alike.  Without labels to learn from, all rows stay.
    """
    net = fitted(docs, labels, folds, held_out, sample_rows)
    if not net.pairs:
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                yield part.filter(pa.array(net.score(*flat(part["text"])) >= accept))

    return docs.mapInArrow(run, docs.schema)
