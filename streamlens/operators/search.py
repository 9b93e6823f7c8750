"""Search events: cleaning, keyword expansion and catalog word indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import clean_query, has_query_word


def normalize(events: DataFrame, query_col: str = "query", keep_empty: bool = False) -> DataFrame:
    """Clean each event's query and drop events whose cleaned query is empty.

    The emptiness test runs on the raw text (a query cleans to something iff
    it holds an ASCII letter or digit), so rows are dropped before the
    cleaning expression runs and the filter is not duplicated by pushdown.
    With ``keep_empty`` these events stay, with a null query.
    """
    if keep_empty:
        return events.withColumn(query_col, F.when(has_query_word(query_col), clean_query(query_col)))
    return (events.where(has_query_word(query_col))
            .withColumn(query_col, clean_query(query_col)))


def explode_keywords(normalized: DataFrame, query_col: str = "query",
                     keep: list[str] | None = None) -> DataFrame:
    """One row per event and word of its cleaned query, with a 1-based position.

    Words are distinct within a cleaned query, so (event, keyword) is unique.
    """
    keep = keep if keep is not None else [c for c in normalized.columns if c != query_col]
    return normalized.select(
        *keep, F.posexplode(F.split(query_col, " ")).alias("_pos", "keyword")
    ).select(*keep, "keyword", (F.col("_pos") + 1).cast("int").alias("position"))


def catalog_keywords(products: DataFrame) -> DataFrame:
    """Index products by cleaned description word.

    One row per product and distinct word of its cleaned description:
    product_id, word, position (1-based), n_words. Products whose description
    is null, empty or cleans to empty have no rows. ``products`` must already
    hold one row per product_id.
    """
    cleaned = normalize(products.select("product_id", F.col("description").alias("text")), "text")
    return cleaned.select(
        "product_id", F.size(F.split("text", " ")).cast("int").alias("n_words"),
        F.posexplode(F.split("text", " ")).alias("_pos", "word"),
    ).select("product_id", "word", (F.col("_pos") + 1).cast("int").alias("position"), "n_words")
