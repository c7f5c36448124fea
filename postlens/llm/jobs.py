"""The operators on the tables of a data folder, with production parameters.

Each job takes ``(spark, base_dir)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postlens.llm import bpe, mixing, pivotsearch, prefixforest, suffixdedup, tokenfiles
from postlens.llm.alignment import align_tokens
from postlens.llm.jaccardjoin import near_copies
from postlens.llm.katz import score_texts
from postlens.llm.language import identify_language
from postlens.llm.quality import score_quality
from postlens.llm.toxicity import score_toxicity
from postlens.session import ship_library_code
from postlens.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_spec(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the word tokenizer in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def tokenizer_pair(folder: str | None = None) -> tuple[str, bytes]:
    """Content of the byte-level tokenizer's file and of the sentencepiece model, by default from the folder TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as pairs, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as pieces:
        return pairs.read(), pieces.read()


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_library_code()
    return read_table(spark, base_dir, name)


def suffix_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove passages of 200 bytes that repeat anywhere in the documents."""
    return suffixdedup.remove_repeats(_table(spark, base_dir, "documents"))


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document into word pieces and decode it again."""
    return bpe.encode_documents(_table(spark, base_dir, "documents"), tokenizer_spec())


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a mix of all sources takes each document."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"))


def exact_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, exactly."""
    return pivotsearch.exact_top_k(_table(spark, base_dir, "embeddings"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return near_copies(_table(spark, base_dir, "documents"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a word-pair model of the corpus."""
    return score_texts(_table(spark, base_dir, "documents"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as token files and summarize each document from what they hold."""
    path = tokenfiles.write_tokens(_table(spark, base_dir, "documents"), tokenizer_spec())
    return tokenfiles.read_tokens(spark.read.parquet(path))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_language(_table(spark, base_dir, "documents"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth vector."""
    return prefixforest.approximate_neighbours(_table(spark, base_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Align the tokens of every document under a byte-level and a sentencepiece tokenizer."""
    return align_tokens(_table(spark, base_dir, "documents"), *tokenizer_pair())
