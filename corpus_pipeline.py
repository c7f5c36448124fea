"""Preparing a training corpus from the documents of a data folder.

Poor texts go first, then near copies, then passages that repeat; what is left is mixed by source and
encoded.  Each stage reads the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.bpe import encode_documents
from postlens.llm.jaccardjoin import one_per_group
from postlens.llm.jobs import tokenizer_spec
from postlens.llm.mixing import mixed_documents
from postlens.llm.quality import good_documents
from postlens.llm.suffixdedup import without_repeats
from postlens.session import new_output_dir, ship_library_code
from postlens.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    ship_library_code()
    return good_documents(docs, read_table(spark, base_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their runs of five words."""
    ship_library_code()
    return one_per_group(docs, percent=80, width=5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once; ``n_chars`` follows the text."""
    ship_library_code()
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with checksums of the ids and of the decoded text."""
    ship_library_code()
    return encode_documents(docs, tokenizer_spec(), with_ids=True)


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the encoded corpus."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
