"""Preparing a training corpus: filter, deduplicate, mix and encode ``documents``.

Each stage takes the rows its predecessor kept. ``run`` writes every stage's result below the
shared checkpoint folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.llm import bpe, common, mixing, near_texts, quality, rules


def keep_good_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    return quality.good_documents(docs, common.read_table(spark, tables_dir, "labels"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base rules or the learned decision list reject.

    The list is learned from the whole table: earlier stages leave too few bad examples.
    """
    labels, examples = (common.read_table(spark, tables_dir, name) for name in ("labels", "documents"))
    return rules.kept_documents(docs, labels, examples)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class."""
    return near_texts.distinct_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of words, at most two copies of a document."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs)


STAGES = [
    ("quality classifier", keep_good_lines),
    ("quality rules", keep_by_rules),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = common.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
