"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept, as a written table, and
returns those to go on with. Rejected documents are gone for all later stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from weekpulse.catalog import read_table
from weekpulse.llm import bpe, exactdup, mixing, neardup, toxicity
from weekpulse.llm.stages import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the weighted lexicon finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(spark, docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, also if a document was delivered several times."""
    return exactdup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return neardup.drop_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(spark, docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids; the tokenizer's folder comes from TOKENIZER_DIR."""
    return bpe.encode(docs, bpe.load_tokenizer(spark, bpe.tokenizer_path(os.environ["TOKENIZER_DIR"])))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns documents with token ids for their text."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name)
    return docs
