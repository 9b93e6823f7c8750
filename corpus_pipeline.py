"""From raw documents to training ids: filter, deduplicate, mix and encode a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm.exact_dedup import drop_exact_copies
from streamlens.llm.jobs import tokenizer_path
from streamlens.llm.mixing import sample_mix
from streamlens.llm.pieces import PieceModel, encode_texts
from streamlens.llm.quality import drop_low_quality
from streamlens.llm.shingle_join import drop_near_duplicates
from streamlens.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality scorer rejects."""
    return drop_low_quality(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that every source reaches its share of words."""
    return sample_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the texts with piece ids, one row per document of the mix."""
    return encode_texts(docs, PieceModel.load(tokenizer_path()))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_first_copies),
    ("near duplicates", keep_one_of_similar),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each writes its result before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
