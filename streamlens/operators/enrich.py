"""Product enrichment of cleaned search queries.

Catalog matching: for a cleaned query q and product p, shared(q, p) is the
number of words of q that occur in p's cleaned description. Each distinct
query resolves to the product with the largest shared count, ties going to
the smallest product_id; with no shared word there is no match.

Joining queries to products on each shared word would emit every (query,
product) pair of a common word, which grows with the product of the two
sides. Instead both sides are keyed by word *sets*:

* every non-empty subset T of a product's word set maps to the smallest
  product_id whose words include T (one row per distinct T after a
  partial aggregation);
* every non-empty subset of a query's catalog words looks itself up.

A product sharing m words with q contains exactly the m-subset of q's words
it shares, so the largest subset found is the best shared count and its
smallest product_id breaks ties. The join emits at most 2^n - 1 rows per
query of n catalog words, however many products share them. Word sets
longer than ``SUBSET_MAX_WORDS`` (pasted texts, long descriptions) are
matched by the per-word join instead, restricted to those rare rows, so the
result stays exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.search import normalize
from streamlens.session import cut_lineage
from streamlens.settings import BROADCAST_MAX_ROWS

MATCH_COLUMNS = ["query", "product_id", "description", "shared_words"]

# Word sets up to this size are matched through their subsets (at most
# 2^10 - 1 = 1023 keys per set); longer ones through the per-word join.
SUBSET_MAX_WORDS = 10


def _subsets(words: str) -> Column:
    """All non-empty subsets of the sorted word array column ``words``, as (key, size).

    Subset m of n words keeps the words whose bit is set in m, for m from 1
    to 2^n - 1; the key is the subset's words joined by spaces.
    """
    chosen = F.expr(f"transform(sequence(1, shiftleft(1, size({words})) - 1), "
                    f"m -> filter({words}, (w, i) -> (shiftright(m, i) & 1) = 1))")
    return F.transform(chosen, lambda t: F.struct(F.array_join(t, " ").alias("key"),
                                                  F.size(t).alias("size")))


def catalog_word_sets(products: DataFrame) -> DataFrame:
    """(words, product_id, description) for each distinct cleaned word set.

    Products with the same word set share every count, so only the smallest
    id of each set can ever win; its stored description comes along.
    ``products`` holds one row per product_id.
    """
    cleaned = normalize(products.select("product_id", "description",
                                        F.col("description").alias("text")), "text")
    per_product = cleaned.select("product_id", "description",
                                 F.array_sort(F.split("text", " ")).alias("words"))
    best = per_product.groupBy("words").agg(F.min(F.struct("product_id", "description")).alias("p"))
    return best.select("words", "p.product_id", "p.description")


def catalog_word_index(products: DataFrame) -> DataFrame:
    """(product_id, word) for the smallest product_id of each distinct cleaned word set."""
    return catalog_word_sets(products).select("product_id", F.explode("words").alias("word"))


def _best(candidates: DataFrame) -> DataFrame:
    """Per query, the candidate with the most shared words, then the smallest product_id."""
    best = candidates.groupBy("query").agg(
        F.min(F.struct((-F.col("shared")).alias("neg"), "product_id")).alias("best"))
    return best.select("query", F.col("best.product_id").alias("product_id"),
                       (-F.col("best.neg")).cast("int").alias("shared"))


def _sized(df: DataFrame, bound: int, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when its proven row bound is within ``max_rows``."""
    return F.broadcast(df) if bound <= max_rows else df


def _word_join(query_words: DataFrame, index: DataFrame) -> DataFrame:
    """Candidates by the per-word join: (query, product_id, shared)."""
    pairs = query_words.join(index, "word")
    return pairs.groupBy("query", "product_id").agg(F.count(F.lit(1)).alias("shared"))


class CatalogIndex:
    """The catalog side of matching, built once per job and reusable across micro-batches.

    Holds the distinct word sets (written once to the shared folder), the
    subset keys of the short ones, and row bounds proven by one aggregation:
    each catalog-side table is broadcast only when its bound is within
    ``max_broadcast_rows`` and shuffle-joined otherwise.
    """

    def __init__(self, products: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS):
        self.max_rows = max_broadcast_rows
        self.sets = cut_lineage(catalog_word_sets(products).withColumn("n", F.size("words")),
                                "word-sets")
        self._short = F.col("n") <= SUBSET_MAX_WORDS
        self.bounds = self.sets.agg(
            F.count(F.lit(1)).alias("sets"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(self._short, F.expr("shiftleft(1L, n) - 1"))),
                       F.lit(0)).alias("subsets"),
        ).first()
        self.subset_owner = _sized(cut_lineage(
            self.sets.where(self._short).select("product_id", F.inline(_subsets("words")))
            .groupBy("key").agg(F.min("product_id").alias("product_id")), "subset-keys"),
            self.bounds["subsets"], self.max_rows)

    def vocabulary(self) -> DataFrame:
        return _sized(self.sets.select(F.explode("words").alias("word")).distinct()
                      .withColumn("known", F.lit(True)), self.bounds["words"], self.max_rows)

    def word_index(self, long_only: bool) -> DataFrame:
        sets = self.sets.where(~self._short) if long_only else self.sets
        return _sized(sets.select("product_id", F.explode("words").alias("word")),
                      self.bounds["words"], self.max_rows)

    def descriptions(self) -> DataFrame:
        return _sized(self.sets.select("product_id", "description"), self.bounds["sets"],
                      self.max_rows)


def match_queries(queries: DataFrame, catalog: DataFrame | CatalogIndex,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS,
                  materialize: bool = True) -> DataFrame:
    """Best catalog product for each distinct query in ``queries.query``.

    ``catalog`` is the product table (one row per product_id) or a prebuilt
    ``CatalogIndex``. Returns query, product_id, description (as stored),
    shared_words (0 and nulls without a match). With ``materialize`` the
    per-query word sets, read by four branches, are written once.
    """
    index = catalog if isinstance(catalog, CatalogIndex) else CatalogIndex(catalog, max_broadcast_rows)
    # Joins look for null keys on one side only; without nulls both sides share one read of the queries.
    distinct = queries.select("query").where("query is not null").distinct()
    # Each distinct query with its words that occur in the catalog (sorted;
    # empty when none do).
    query_words = distinct.select("query", F.explode(F.split("query", " ")).alias("word"))
    per_query = query_words.join(index.vocabulary(), "word", "left").groupBy("query").agg(
        F.array_sort(F.collect_list(F.when(F.col("known"), F.col("word")))).alias("words"))
    if materialize:
        per_query = cut_lineage(per_query, "query-words")
    short_q = per_query.where((F.size("words") > 0) & (F.size("words") <= SUBSET_MAX_WORDS))
    long_q = per_query.where(F.size("words") > SUBSET_MAX_WORDS)

    by_subset = (short_q.select("query", F.inline(_subsets("words")))
                 .join(index.subset_owner, "key")
                 .select("query", "product_id", F.col("size").alias("shared")))
    by_long_product = _word_join(short_q.select("query", F.explode("words").alias("word")),
                                 index.word_index(long_only=True))
    by_long_query = _word_join(long_q.select("query", F.explode("words").alias("word")),
                               index.word_index(long_only=False))

    best = _best(by_subset.unionByName(by_long_product).unionByName(by_long_query))
    described = best.join(index.descriptions(), "product_id", "left")
    return per_query.select("query").join(described, "query", "left").select(
        "query", "product_id", "description",
        F.coalesce("shared", F.lit(0)).cast("int").alias("shared_words"))


class ProductLookup:
    """A product lookup service called with cleaned queries.

    ``open`` runs once per worker task before any lookup and ``close`` once
    after the last; ``lookup`` returns (product_id, description) or None.
    Lookups must be safe to repeat: a retried task asks again.
    """

    def open(self) -> None:
        pass

    def lookup(self, query: str) -> tuple[str, str | None] | None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class NoProductLookup(ProductLookup):
    """The shipped lookup: it never finds a product."""

    def lookup(self, query: str) -> None:
        return None


def lookup_products(queries: DataFrame,
                    make_lookup: Callable[[], ProductLookup] = NoProductLookup) -> DataFrame:
    """Ask a lookup service about each distinct query, one client per task.

    Returns query, product_id, product_description. Each distinct query is
    asked once per task attempt, so the answer does not depend on how often
    a query occurs.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_lookup()
        client.open()
        try:
            for batch in batches:
                answers = [client.lookup(q) for q in batch["query"]]
                yield pd.DataFrame({
                    "query": batch["query"],
                    "product_id": [a[0] if a else None for a in answers],
                    "product_description": [a[1] if a else None for a in answers],
                })
        finally:
            client.close()

    schema = "query string, product_id string, product_description string"
    return queries.select("query").distinct().mapInPandas(ask, schema)
