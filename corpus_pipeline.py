"""Prepare a document table for language-model training.

Run it with ``run(spark, data_dir)``, where ``data_dir`` holds ``documents``,
``labels`` and ``benchmark`` as Parquet. Toxic documents go first, then copies, near
copies and documents that repeat benchmark passages; what is left is packed into
training sequences. Every stage is written to the session's shared folder and read
again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.contamination import drop_contaminated
from cohortlens.llm.exact_copies import drop_copies
from cohortlens.llm.near_copies import drop_near_copies
from cohortlens.llm.packing import default_tokenizer, pack
from cohortlens.llm.storage import stored
from cohortlens.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled examples don't show to be toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("contamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the whole document table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
