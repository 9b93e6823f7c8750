"""Exact deduplication of texts that stays even when one text fills a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty.

    The pattern skips single spaces, which need no change.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per distinct normalized text: text_sha256, check, keep_id and group_size.

    Copies are combined in three steps, each grouping by digest and whole text,
    so a digest alone never merges two texts: inside every input task, then per
    digest and salt, then over the salts. A text that fills a third of the
    table reaches the last step as at most ``salts`` rows.
    """
    text = normalized(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("keep_id"), text.alias("text"),
                       F.sha2(text, 256).alias("text_sha256"),
                       F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).alias("salt"))
    salted = rows.groupBy("text_sha256", "salt", "text").agg(
        F.min("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (salted.groupBy("text_sha256", "text")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .select("text_sha256", F.xxhash64("text").alias("check"), "keep_id", "group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 salts: int = SALTS) -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the smallest id stays. Null texts are copies of
    the empty text. A null id never wins over another id; a group that has only
    null ids keeps them all. Rows that repeat the winning id and text are all
    marked kept, since nothing tells them apart. An empty table gives no rows;
    other columns are ignored.
    """
    text = normalized(F.col(text_col))
    members = docs.select(F.col(id_col), F.sha2(text, 256).alias("text_sha256"),
                          F.xxhash64(text).alias("check"))
    groups = text_groups(docs, id_col, text_col, salts)
    return members.join(groups, ["text_sha256", "check"]).select(
        F.col(id_col), "keep_id", "group_size",
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay after exact deduplication, with all their columns."""
    keep = text_groups(docs, id_col, text_col).select(F.col("keep_id").alias("__keep_id")).distinct()
    return docs.join(keep.hint("merge"), F.col(id_col).eqNullSafe(F.col("__keep_id")), "left_semi")
