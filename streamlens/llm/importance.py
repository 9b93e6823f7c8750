"""Importance resampling: draw the documents whose words are most like those of a target set of texts."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.shingles import chunks
from streamlens.session import cut_lineage

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2_024

# Letters, digits and all bytes of characters outside ASCII, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def hashed_features(encoded: list[bytes], width: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``width`` words: the text each run stands in, and its bucket.

    The texts are joined by a line break, which no word holds, and one pass of
    the pattern finds the words of all of them. Runs that reach over the end of
    a text are masked out. A run's hash is the CRC-32 of its words joined by one
    space, continued word by word from the run before.
    """
    joined = b"\n".join(encoded).lower()
    found = [(m.start(), m[0]) for m in WORD.finditer(joined)]
    words = [word for _, word in found]
    ends = np.cumsum([len(text) + 1 for text in encoded])
    text_of = np.searchsorted(ends, np.array([at for at, _ in found], dtype=np.int64), side="right")
    crc = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    yield text_of, crc % buckets
    spaced = [b" " + word for word in words] if width > 1 else []
    for k in range(1, width):
        crc = np.fromiter(map(zlib.crc32, spaced[k:], crc[:-1].tolist()), np.int64, max(len(words) - k, 0))
        inside = text_of[k:] == text_of[:len(crc)]
        yield text_of[k:][inside], crc[inside] % buckets


def bucket_counts(docs: DataFrame, text_col: str = "text", width: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; each task sends one row per bucket."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for encoded in chunks(batch["text"]):
                for _, bucket in hashed_features(encoded, width, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    counts = np.zeros(buckets, np.int64)
    for row in (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket int, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of how much likelier it is in the target, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((int(b) + 1) * (s + n) / ((int(a) + 1) * (t + n))))
                     for a, b in zip(corpus, target)], dtype=np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: id, n_words, n_features and weight (mean gain of its features, rounded down)."""
    gains = bucket_gains(bucket_counts(docs, text_col, width, buckets), bucket_counts(target, text_col, width, buckets))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = [np.zeros((3, 0), np.int64)]
        for encoded in chunks(texts):
            n_words = n_features = None
            total = 0
            for text_of, bucket in hashed_features(encoded, width, buckets):
                found = np.bincount(text_of, minlength=len(encoded))
                n_words = found if n_words is None else n_words
                n_features = found if n_features is None else n_features + found
                total = total + np.bincount(text_of, gains[bucket], minlength=len(encoded)).astype(np.int64)
            parts.append(np.stack([n_words, n_features, total // np.maximum(n_features, 1)]))
        return pd.DataFrame(np.concatenate(parts, axis=1).T, columns=["n_words", "n_features", "weight"])

    return docs.select(F.col(id_col), weigh(F.col(text_col)).alias("w")).select(id_col, "w.*")


def ranked(rows: DataFrame, id_col: str, eligible: Column, n: int) -> DataFrame:
    """Add ``rank``: 1 to ``n`` for the highest scores of the eligible rows, ties to smaller ids, else null.

    Scores are whole numbers from a narrow range, so a count per score tells
    where each score's ranks begin, and only rows of one score are sorted together.
    """
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    per_score = rows.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("__rows")).select(
        "score", F.coalesce(F.sum("__rows").over(higher), F.lit(0)).alias("__above"))
    least = per_score.where(F.col("__above") < n).agg(F.min("score")).first()[0]
    in_reach = F.coalesce(eligible & (F.col("score") >= F.lit(least)), F.lit(False))
    place = F.col("__above") + F.row_number().over(Window.partitionBy("score").orderBy(id_col))
    first = rows.where(in_reach).join(per_score, "score").withColumn("rank", place).withColumn(
        "rank", F.when(F.col("rank") <= n, F.col("rank")))
    return first.select(*rows.columns, "rank").unionByName(
        rows.where(~in_reach).withColumn("rank", F.lit(None).cast("long")))


def resample_to_target(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       width: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS,
                       percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, by how much they are like the target.

    Returns one row per document: id, n_words, n_features, weight, score and
    rank (1 for the highest score, null when not drawn). The score adds seeded
    Gumbel noise to the weight, so the highest scores are a random draw in
    proportion to the likelihood ratio, and reruns draw the same documents.

    Null texts count as empty; texts without words have weight 0. Documents
    with a null id have no score and are never drawn. Repeated rows are each
    ranked. An empty target or table gives a valid result; other columns are ignored.
    """
    unit = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10)
            .cast("long") + 0.5) / 4294967296
    scored = cut_lineage(importance_weights(docs, target, id_col, text_col, width, buckets).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(unit)))), "importance")
    eligible = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    return ranked(scored, id_col, eligible, scored.where(eligible).count() * percent // 100)
