"""Turn raw documents into packed training sequences, one stage after another.

Every stage works on what the one before it kept. Stages are functions of
``(spark, docs, data_dir)``; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.contamination import find_benchmark_copies
from threadmill.llm.jaccard import group_near_duplicates
from threadmill.llm.packing import pack_documents
from threadmill.llm.quality import fit_quality, score_quality
from threadmill.llm.queries import QUALITY_THRESHOLD, TOXICITY_THRESHOLD, tokenizer_path
from threadmill.llm.texts import written
from threadmill.llm.toxicity import fit_toxicity, score_toxicity
from threadmill.plans.inputs import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scores = score_toxicity(docs, model)
    return docs.join(scores.where(F.col("score") >= TOXICITY_THRESHOLD), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that reach the quality threshold."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    scores = score_quality(docs, model)
    return docs.join(scores.where(F.col("score") < QUALITY_THRESHOLD), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = group_near_duplicates(docs)
    return docs.join(groups.where("component_id < doc_id"), "doc_id", "left_anti")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    copies = find_benchmark_copies(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(copies, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
