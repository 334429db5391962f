"""Prepares the documents of a corpus for training a language model.

``run`` applies the stages in order.  Each stage takes the documents that the one
before it kept, and its result is written and read back before the next begins, so
that a lost executor costs at most the tasks then running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saleslake.llm import boilerplate, bpe, mixing, near_duplicates, toxicity
from saleslake.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier calls toxic; it learns from the labelled documents."""
    labelled = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return toxicity.drop_toxic(docs, labelled, toxicity.training_labels(spark, tables_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of the texts that their source repeats on many pages."""
    return boilerplate.drop_boilerplate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents of each source, some repeatedly, until the sources have their target shares."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.with_tokens(docs, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name)
    return docs
