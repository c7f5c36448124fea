"""Approximate reports for text volumes too large for exact distinct counting."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from postlens.session import ship_library_code

from postlens.functions.text import has_text, qualifying_terms
from postlens.operators.reports import _ranked, term_occurrences

SKETCH_CAPACITY = 1000


def approx_term_count(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct qualifying terms."""
    return term_occurrences(facts).agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("est_total_found"))


def approx_top_terms(facts: DataFrame, k: int = 10, capacity: int = SKETCH_CAPACITY) -> DataFrame:
    """The ``k`` most mentioned terms with estimated mention counts.

    Facts are hash-partitioned by message id and sorted within each task, so
    every copy of an id is in one task, next to each other, and (term, message)
    pairs are deduplicated there without a further shuffle.  Each task keeps only its ``capacity`` most frequent
    terms; a term missing from a task's list occurs there at most
    N_task / (capacity + 1) times, so every merged estimate is low by at most
    N / (capacity + 1), N being the number of distinct (term, message) pairs.
    """
    keep = int(capacity)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows arrive sorted by message id, so the terms of one message are
        # deduplicated as it streams by; memory holds the task's term counts only.
        counts: Counter = Counter()
        current, seen = None, set()
        for batch in batches:
            for mid, terms in zip(batch["message_id"].tolist(), batch["terms"].tolist()):
                if mid != current:
                    counts.update(seen)
                    current, seen = mid, set()
                if terms is not None:
                    seen.update(terms)
        counts.update(seen)
        top = counts.most_common(keep)
        if top:
            yield pd.DataFrame(top, columns=["term", "n"])

    terms = (facts.filter(has_text(F.col("message_text")))
                  .select("message_id", qualifying_terms(F.col("message_text")).alias("terms"))
                  .repartition("message_id").sortWithinPartitions("message_id"))
    ship_library_code()
    sketches = terms.mapInPandas(summarize, "term string, n bigint")
    merged = sketches.groupBy("term").agg(F.sum("n").alias("est_mentions"))
    return (_ranked(merged, [F.col("est_mentions").desc(), F.col("term").asc()], k)
            .select("rank", "term", "est_mentions").orderBy("rank"))


def approx_channel_view_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per channel (actual values)."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (facts.groupBy("channel_name").agg(q.alias("q"))
                 .select("channel_name", F.col("q")[0].cast("int").alias("p50"),
                         F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))
