"""Prepares a text corpus for training: filters, deduplicates, decontaminates and tokenizes documents.

Each stage takes the documents its predecessor kept and returns those it keeps,
with all their columns; the last returns token digests. Between stages the
documents are written to shared storage and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bucketeer.llm import byte_bpe, decontamination, exact_dedup, jaccard_join, toxicity
from bucketeer.llm.common import materialise, table


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of toxic severity, by a model fitted on the labelled ones."""
    return toxicity.drop_toxic(docs, table(spark, sf_dir, "labels"))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def near_dedup_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that near-duplicate links connect."""
    return jaccard_join.drop_near_copies(docs)


def decontamination_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of benchmark items."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def tokenizing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the remaining texts and checks that they decode to themselves."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    return byte_bpe.token_digests(docs, ranks)


STAGES = [
    ("toxicity", toxicity_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("decontamination", decontamination_stage),
    ("byte-level BPE", tokenizing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token digests of every document that all stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
