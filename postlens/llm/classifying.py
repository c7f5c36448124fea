"""What the text classifiers share: bounded training samples and the split by hashed id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4_000


def fold(doc_id: Column, folds: int) -> Column:
    """The CRC-32 of an id as text, modulo ``folds``: the same on every run and cluster."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = SAMPLE_ROWS) -> list[tuple[str, object]]:
    """At most ``max_rows`` whole texts with their labels, in the order of their hashed ids.

    ``labels`` has ``doc_id`` and ``label``.  Ids are drawn before any text is read, so only the texts of the sample move, whatever
    the size of the table.  Rows without id, label or text are left out; of texts that share an id the smallest counts, and so does the
    smallest label.
    """
    drawn = (labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
             .groupBy(F.col("doc_id").alias("_id")).agg(F.min("label").alias("label"))
             .withColumn("_draw", F.xxhash64("_id")).orderBy("_draw", "_id").limit(max_rows))
    texts = (docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
             .filter("text is not null").groupBy("_draw", "_id").agg(F.min("text").alias("text"), F.min("label").alias("label")))
    return [(r["text"], r["label"]) for r in sorted(texts.collect(), key=lambda r: (r["_draw"], r["_id"]))]
