"""Jobs over a folder of stored tables; each takes ``(spark, data_dir)`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.exact_dedup import exact_copies
from streamlens.llm.importance import resample_to_target
from streamlens.llm.language_model import score_texts
from streamlens.llm.licenses import license_notices
from streamlens.llm.mixing import mix_sources
from streamlens.llm.pieces import PieceModel, decoded, encode_texts
from streamlens.llm.quality import document_quality
from streamlens.llm.repeats import remove_repeats
from streamlens.llm.secret_scan import find_secrets, secret_report
from streamlens.llm.shingle_join import near_duplicate_texts
from streamlens.llm.site_style import extract_text
from streamlens.llm.vector_codes import compress_vectors, with_group_error
from streamlens.llm.vector_dedup import near_duplicate_vectors


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies(read(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most of their five-word shingles."""
    return near_duplicate_texts(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.95."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the paragraphs of all documents."""
    return license_notices(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to train on."""
    return document_quality(read(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and where they stand."""
    return secret_report(find_secrets(read(spark, data_dir, "documents")))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is to a language model trained on six in seven of them."""
    return score_texts(read(spark, data_dir, "documents"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, with their errors by vector and by label."""
    return with_group_error(compress_vectors(read(spark, data_dir, "embeddings"), keep=("label",)))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    return resample_to_target(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand in earlier ones."""
    return remove_repeats(read(spark, data_dir, "documents")).withColumn(
        "kept_sha256", F.sha2("text", 256)).drop("text")


def tokenizer_path() -> str:
    """The piece model of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text they decode to."""
    model = PieceModel.load(model_path or tokenizer_path())
    return encode_texts(read(spark, data_dir, "documents"), model).withColumn("text", decoded(F.col("ids"), model))
