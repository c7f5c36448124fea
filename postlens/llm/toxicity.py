"""Toxicity scores by weak supervision.

Two kinds of voters call a text toxic: entries of a lexicon (a whole word) and patterns (the beginning of words, which
catches inflected and compound insults).  Both are taken from labelled texts.  A generative model then estimates, over labelled and
unlabelled texts together, how often each voter is right and which voters merely repeat each other, and gives every
text a probability.  A linear classifier over words and word beginnings learns from these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.classifying import fold, training_sample
from postlens.llm.textbytes import LOWER, Hashed, Powers, flat, mix, pieces, words

#: Most labelled texts, and most unlabelled ones, that the model learns from.
SAMPLE_ROWS = 4_000
#: Lengths in bytes of the word beginnings that serve as patterns.
STEMS = (4, 5, 6, 7)
#: Most voters, and most terms that the classifier looks at.
VOTERS = 600
FEATURES = 1_000
ACCEPT = 0.3
_LETTERS = np.where((LOWER >= ord("a")) & (LOWER <= ord("z")) | (LOWER >= 0x80), LOWER, ord(" ")).astype(np.uint8)


def density(times: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """How dense a term is in a text, as occurrences for each 100 words; short texts count as a little longer, 1 is the most."""
    return np.minimum(1, times / (1 + n_words / 100))


def terms(texts: pa.Array, powers: Powers) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of their beginnings of each length, each with the number of the text they stand in.

    Words are runs of letters; bytes beyond ASCII count as letters, A-Z as lower case.
    """
    data, offsets = flat(texts)
    data = _LETTERS[data]
    start, end, before = words(data, offsets)
    if not len(start):
        return
    hashed, text = Hashed(data, powers), np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    yield mix(hashed.spans(start, end)), text
    for size in STEMS:
        longer = end - start > size
        yield mix(hashed.spans(start[longer], start[longer] + size) + np.uint64(size)), text[longer]


def term_table(texts: Sequence[str], powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms that at least three of the texts hold, and for each (text, position of its term) the density."""
    found = []
    for at in range(0, len(texts), 200):
        parts = list(terms(pa.array(texts[at:at + 200]), powers))
        if parts:
            n_words = np.bincount(parts[0][1], minlength=200)
            key, text = (np.concatenate(x) for x in zip(*parts))
            order = np.lexsort((key, text))
            key, text = key[order], text[order]
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1])))
            dense = density(np.diff(np.append(new, len(key))), n_words[text[new]])
            found.append((key[new], (text[new] + at).astype(np.int32), dense.astype(np.float32)))
    if not found:
        return np.zeros(0, dtype=np.uint64), *np.zeros((2, 0), dtype=np.int64), np.zeros(0)
    names = np.concatenate([key for key, *_ in found])
    names.sort()
    names = np.unique(names[2:][names[2:] == names[:-2]])
    out = []
    for key, text, dense in found if len(names) else ():
        column = np.minimum(np.searchsorted(names, key), len(names) - 1).astype(np.int32)
        kept = names[column] == key
        out.append((text[kept], column[kept], dense[kept]))
    return names, *(map(np.concatenate, zip(*out)) if out else np.zeros((3, 0), dtype=np.int64))


def evidence(rows: np.ndarray, columns: np.ndarray, n: int, toxic: np.ndarray, known: np.ndarray) -> np.ndarray:
    """How sure it is that each term prefers toxic texts: the log of the odds against chance (0 if it doesn't).

    By Chernoff's bound, chance alone exceeds ``x`` for about one in ``exp(x)`` terms.
    """
    share = float(np.clip(toxic[known].mean(), 1e-3, 0.999)) if known.any() else 0.5
    own = known[rows]
    size = np.maximum(np.bincount(columns[own], minlength=n), 1e-9)
    part = np.clip(np.bincount(columns[own], weights=toxic[rows[own]], minlength=n) / size, 1e-9, 1 - 1e-9)
    sure = size * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    return np.where(part > share, sure, 0.0)


def logit(p: np.ndarray | float) -> np.ndarray | float:
    return np.log(p) - np.log1p(-p)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_model(votes: np.ndarray, label: np.ndarray, steps: int = 8) -> np.ndarray:
    """The probability of each text to be toxic, by expectation maximisation.

    ``votes`` has a row per text and a column per voter: 1 for toxic, 0 for no opinion.  ``label`` is 1, 0 or -1 where unknown;
    it counts as one more, nearly certain vote.  A voter's accuracy is the share of toxic texts among those it names, as the others see them.  Voters that mostly
    repeat each other among the toxic texts, such as a word and its beginning, are correlated; each counts by the inverse of the sum of
    its correlations, so such a family speaks with one voice.  Silence of all voters is a voter, too.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(np.float32)
    known = label >= 0
    share = float(np.clip((label[known].sum() + 1) / (known.sum() + 2), 0.01, 0.99))
    told = np.where(known, np.where(label == 1, 4.0, -4.0), 0.0)
    judged = np.where(known, label == 1, share)[:, None] * votes  # what all others say about the texts that a voter names
    probable, counted = np.where(label == 1, 1.0, 0.0), known.astype(np.float64)
    for _ in range(steps):
        accuracy = (counted @ judged + share) / (counted @ votes + 1)
        weight = (probable * counted / max(1e-9, (probable * counted).sum())).astype(np.float32)
        apart = votes - weight @ votes
        joint = (apart * weight[:, None]).T @ apart
        spread = np.sqrt(np.maximum(np.diag(joint), 1e-9))
        correlation = joint / spread[:, None] / spread
        family = np.where(correlation > 0.5, correlation, 0)
        np.fill_diagonal(family, 1)
        said = votes * ((logit(np.clip(accuracy, 1e-3, 0.999)) - logit(share)) / family.sum(axis=1)).astype(np.float32)
        total = logit(share) + said.sum(axis=1) + told
        judged = sigmoid(total[:, None] - said @ (family > 0).astype(np.float32)) * votes
        probable, counted = sigmoid(total), np.ones(len(votes))
    return probable


class ToxicTerms:
    """A linear classifier: the densities of the terms in a text, times their weights."""

    def __init__(self, names: np.ndarray, weights: np.ndarray, bias: float) -> None:
        order = np.argsort(names)
        self.names, self.weights, self.bias = names[order], weights[order], bias
        self.rough = np.zeros(1 << 20, dtype=bool)  # tells nearly all other terms apart by one look
        self.rough[names >> np.uint64(44)] = True

    def score(self, texts: pa.Array, powers: Powers) -> np.ndarray:
        total, n_words, held = np.full(len(texts), self.bias), None, []
        for key, text in terms(texts, powers) if len(self.names) else ():
            if n_words is None:
                n_words = np.bincount(text, minlength=len(texts))
            near = np.flatnonzero(self.rough[key >> np.uint64(44)])
            at = np.minimum(np.searchsorted(self.names, key[near]), len(self.names) - 1)
            same = self.names[at] == key[near]
            held.append(text[near[same]] * len(self.names) + at[same])
        if held:
            place, times = np.unique(np.concatenate(held), return_counts=True)
            text, at = np.divmod(place, len(self.names))
            total += np.bincount(text, weights=self.weights[at] * density(times, n_words[text]), minlength=len(total))
        return sigmoid(total)


def regression(x: np.ndarray, target: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression on probabilities, with a small ridge, by Newton's method; the last column is the intercept."""
    weights = np.zeros(x.shape[1], dtype=np.float32)
    weights[-1] = logit(np.clip(target.mean(), 1e-3, 0.999))
    ridge = np.append(np.full(len(weights) - 1, 0.3), 1e-3).astype(np.float32)
    for _ in range(steps):
        now = sigmoid(x @ weights)
        curve = (x * (now * (1 - now) + 1e-4).astype(np.float32)[:, None]).T @ x + np.diag(ridge)
        weights -= np.linalg.solve(curve, x.T @ (now - target).astype(np.float32) + ridge * weights)
    return weights.astype(np.float64)


def train(labelled: Sequence[tuple[str, int]], others: Sequence[str] = ()) -> ToxicTerms:
    """Choose voters by the labels, let the label model judge all texts, and fit the classifier to its judgement."""
    label = np.array([int(l) for _, l in labelled] + [-1] * len(others))
    names, rows, columns, dense = term_table([t for t, _ in labelled] + list(others), Powers())
    if not len(names) or not (label == 1).any():
        share = (label == 1).sum() / max(1, (label >= 0).sum())
        return ToxicTerms(names[:0], np.zeros(0), float(logit(np.clip(share, 0.01, 0.99))))

    def matrix(chosen: np.ndarray) -> np.ndarray:
        place = np.full(len(names), -1)
        place[chosen] = np.arange(len(chosen))
        out = np.zeros((len(label), len(chosen)), dtype=np.float32)
        held = place[columns] >= 0
        out[rows[held], place[columns[held]]] = dense[held]
        return out

    def telling(toxic: np.ndarray, known: np.ndarray, most: int) -> np.ndarray:
        sure = evidence(rows, columns, len(names), toxic, known)
        best = np.argsort(-sure, kind="stable")[:most]
        return best[sure[best] > np.log(len(names))]  # about one of them by chance

    probable = label_model(matrix(telling((label == 1).astype(np.float64), label >= 0, VOTERS)) > 0, label)
    chosen = telling(probable, np.ones(len(label), dtype=bool), FEATURES)
    x = np.column_stack([matrix(chosen), np.ones(len(label), dtype=np.float32)])
    weights = regression(x, probable)
    return ToxicTerms(names[chosen], weights[:-1], float(weights[-1]))


def fitted(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, sample_rows: int) -> ToxicTerms:
    known = labels.filter(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.col("toxic").alias("label"))
    others = (docs.filter(fold(F.col("doc_id"), folds) != held_out).select("doc_id", F.lit(-1).alias("label"))
              .join(labels.select("doc_id"), "doc_id", "left_anti"))
    return train(training_sample(docs, known, sample_rows), [text for text, _ in training_sample(docs, others, sample_rows)])


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, accept: float = ACCEPT,
                   sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every whole text for toxicity.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The model learns from at most ``sample_rows``
    labelled and as many unlabelled texts outside the held-out fold.  Returns one row per input row, repeated ones
    included: ``doc_id``, ``held_out`` (false without an id), ``score`` (0 to 1) and ``predicted`` (1 from ``accept`` on).  A null
    text counts as empty; texts without a telling word get the same low score.  Without any toxic label that is the score of all texts.
    """
    model = fitted(docs, labels, folds, held_out, sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(model.score(part["text"], powers))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
            .select("doc_id", F.coalesce(fold(F.col("doc_id"), folds) == held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= accept).cast("int").alias("predicted")))
