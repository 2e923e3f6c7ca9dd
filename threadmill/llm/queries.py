"""The corpus operators as queries over a data folder with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.alignment import align_tokenizers
from threadmill.llm.contamination import find_benchmark_copies
from threadmill.llm.fingerprints import compare_fingerprints
from threadmill.llm.html_text import extract_main_text
from threadmill.llm.jaccard import group_near_duplicates
from threadmill.llm.language import fit_language, identify_language
from threadmill.llm.near_vectors import group_near_vectors
from threadmill.llm.packing import pack_documents
from threadmill.llm.quality import fit_quality, score_quality
from threadmill.llm.texts import is_held_out
from threadmill.llm.token_counts import count_tokens
from threadmill.llm.toxicity import fit_toxicity, score_toxicity
from threadmill.llm.warc import read_archives, write_archives
from threadmill.plans.inputs import read_table

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the fold kept out of training marked."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return _decided(scored, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the fold kept out of training marked."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, data_dir, "labels")))
    return _decided(scored, TOXICITY_THRESHOLD)


def _decided(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", predicted)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back and list their records."""
    records = read_archives(write_archives(read_table(spark, data_dir, "pages")), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with the fold kept out of training marked."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, fit_language(docs))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them."""
    return compare_fingerprints(read_table(spark, data_dir, "documents"))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exactly or with a few edits."""
    return find_benchmark_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path())


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    docs = read_table(spark, data_dir, "documents")
    return align_tokenizers(docs, tokenizer_path(BYTE_LEVEL_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return group_near_vectors(read_table(spark, data_dir, "embeddings"))
