"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Pairs and triples of lower-cased characters are hashed to a fixed number of features.  Weights
are trained by follow-the-regularised-leader, whose elastic-net penalty leaves weights of
features that tell nothing at zero; a temperature fitted on texts kept aside calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.classifying import SAMPLE_ROWS, fold, training_sample
from postlens.llm.textbytes import pieces

BITS = 15
UNKNOWN = "und"
_PIECE = 1 << 17


def features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character pairs and triples of all texts, and the n+1 offsets of the texts.

    Each text is framed by spaces, so even one letter gives features.  Both kinds stand together for each
    character.
    """
    lowered = [f"  {(t or '').lower()} " for t in texts]
    size = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint32)
    ends = np.cumsum(size)
    mask = np.ones(len(codes), dtype=bool)  # the first two characters have nothing before them in their text
    begin = ends - size
    mask[begin] = mask[begin + 1] = False
    at = np.flatnonzero(mask)
    pair = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA6B)
    triple = (pair ^ (pair >> np.uint32(15))) * np.uint32(0xC2B2AE35) + codes[at - 2] * np.uint32(0x27D4EB2F)
    found = np.empty(2 * len(at), dtype=np.uint32)
    shift = np.uint32(32 - BITS)
    found[0::2] = ((pair ^ (pair >> np.uint32(13))) * np.uint32(0x165667B1)) >> shift
    found[1::2] = ((triple ^ (triple >> np.uint32(13))) * np.uint32(0x165667B1)) >> shift
    return found, np.concatenate([[0], np.cumsum(2 * (size - 2))])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each feature occurs, and how many texts there are.

    Every task counts its own texts into one array of fixed size; the arrays are summed by Spark.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, texts = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            for part in pieces(batch, "text", _PIECE):
                found, offsets = features(part["text"].to_pylist())
                key = np.repeat(np.arange(len(part), dtype=np.int64), np.diff(offsets)) << BITS | found
                if len(part) <= 256:
                    seen = np.zeros(len(part) << BITS, dtype=bool)
                    seen[key] = True
                    count += seen.reshape(len(part), -1).sum(axis=0)
                else:
                    count += np.bincount(np.unique(key) & ((1 << BITS) - 1), minlength=1 << BITS)
                texts += len(part)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(count[used], texts))], ["feature", "n"])

    totals = docs.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    out, texts = np.zeros(1 << BITS, dtype=np.int64), 0
    for feature, n in totals:  # at most one row per feature
        if feature < 0:
            texts = n
        else:
            out[feature] = n
    return out, texts


class LanguageModel:
    def __init__(self, languages: list[str], idf: np.ndarray) -> None:
        self.languages, self.idf = languages, idf.astype(np.float32)
        self.weights = np.zeros((1 << BITS, len(languages)), dtype=np.float32)
        self.bias = np.zeros(len(languages))
        self.temperature = 1.0
        self.ready: np.ndarray | None = None

    def logits(self, texts: Sequence[str | None]) -> np.ndarray:
        """Term frequencies are shares of a text's n-grams, so a score is the mean weight of them."""
        if self.ready is None:
            self.ready = self.weights * self.idf[:, None]
        found, offsets = features(texts)
        sums = np.add.reduceat(self.ready.take(found, axis=0), offsets[:-1], axis=0, dtype=np.float64)
        return sums / np.diff(offsets)[:, None] + self.bias

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def train(sample: Sequence[tuple[str, str]], idf: np.ndarray, epochs: int = 3, alpha: float = 2.0,
          beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> LanguageModel:
    """FTRL-proximal over single texts; every tenth text is kept aside for the temperature."""
    model = LanguageModel(sorted({label for _, label in sample}), idf)
    k = len(model.languages)
    if not k:
        return model
    number = {label: i for i, label in enumerate(model.languages)}
    kept = sample[::10] if len(sample) >= 50 else []
    rest = [row for i, row in enumerate(sample) if i % 10] if kept else sample
    z = np.zeros(((1 << BITS) + 1, k))
    n = np.zeros_like(z)

    def leader(rows: np.ndarray) -> np.ndarray:
        own = z[rows]
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[rows])) / alpha + l2))

    for _ in range(epochs):
        for text, label in rest:
            found, _offsets = features([text])
            rows, times = np.unique(found, return_counts=True)
            value = np.append(times / len(found) * idf[rows], 1.0)[:, None]
            rows = np.append(rows, 1 << BITS)  # the last row is the bias
            weights = leader(rows)
            error = softmax((value * weights).sum(axis=0)[None, :])[0]
            error[number[label]] -= 1
            gradient = value * error
            z[rows] += gradient - (np.sqrt(n[rows] + gradient ** 2) - np.sqrt(n[rows])) / alpha * weights
            n[rows] += gradient ** 2
    everything = leader(np.arange((1 << BITS) + 1))
    model.weights, model.bias = everything[:-1].astype(np.float32), everything[-1]
    if kept:
        scores = model.logits([text for text, _ in kept])
        right = np.array([number[label] for _, label in kept])
        loss = {t: -np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in np.geomspace(0.002, 5, 80)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def identify_language(docs: DataFrame, folds: int = 3, held_out: int = 1, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  Document frequencies come from all texts with a language
    outside the held-out fold, weights from at most ``sample_rows`` of them.  Returns one row per input row:
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the calibrated probability of that language.  A text that is null
    or has no letter gets ``und`` and score 0, and so do all texts if there is nothing to learn from.
    """
    known = docs.filter((fold(F.col("doc_id"), folds) != held_out) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    frequency, texts = document_frequencies(known)
    sample = training_sample(known, known.select("doc_id", F.col("lang").alias("label")), sample_rows)
    model = train(sample, np.log((1 + texts) / (1 + frequency)) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", _PIECE):
                texts = part["text"].to_pylist()
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if model.languages:
                    found = model.probabilities(texts)
                    lettered = np.array([any(map(str.isalpha, t or "")) for t in texts])
                    scores = np.where(lettered, found.max(axis=1), 0.0)
                    names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(found.argmax(axis=1), lettered)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
            .select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))
