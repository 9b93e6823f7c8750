"""Typo correction of cleaned search queries against a vocabulary.

A word is recognized when it is in the vocabulary (the cleaned catalog words
and the query words searched at least ``min_frequency`` times) or holds no
letter (sizes, model numbers). An unrecognized word is replaced by the
closest vocabulary word within a small edit distance (1 for words of up to
``long_word`` letters, 2 beyond), preferring the smaller distance, then the
more frequent word, then the first in order. Failing that, a word made of
two vocabulary words run together is split into them (the split whose
rarer half is most frequent wins). Otherwise it is discarded.

Candidates come from a symmetric-deletion index: two words within edit
distance k share a string obtained by deleting at most k characters from
each. Deletion strings shorter than ``min_key`` are not indexed, so short
common keys never link large groups of words; the Levenshtein distance of
every candidate pair is then checked exactly. All of this runs on distinct
words, and events are rebuilt by a join on the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.operators.joins import join_checked
from streamlens.session import cut_lineage


def deletion_keys(words: DataFrame, max_distance_col: str = "max_distance",
                  min_key: int = 1) -> DataFrame:
    """(word, key) for the word itself and its 1- and 2-character deletions."""
    one = F.expr("transform(sequence(1, length(word)), "
                 "i -> concat(substring(word, 1, i - 1), substring(word, i + 1)))")
    two = F.expr("flatten(transform(sequence(1, length(word)), i -> transform(sequence(i + 1, "
                 "greatest(length(word), i + 1)), j -> concat(substring(word, 1, i - 1), "
                 "substring(word, i + 1, j - i - 1), substring(word, j + 1)))))")
    keys = F.array_union(F.array(F.col("word")),
                         F.when(F.col(max_distance_col) >= 2, F.array_union(one, two)).otherwise(one))
    return (words.select("word", F.explode(F.array_distinct(keys)).alias("key"))
            .where(F.length("key") >= min_key))


def split_words(unknown: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, replacement) for words that are two vocabulary words run together."""
    cuts = unknown.select("word", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("i")) \
        .where(F.length("word") >= 2)
    halves = cuts.select("word", F.expr("substring(word, 1, i)").alias("head"),
                         F.expr("substring(word, i + 1)").alias("tail"))
    vocab = vocabulary.select("word", "frequency")
    both = (halves.join(vocab.withColumnRenamed("word", "head").withColumnRenamed("frequency", "f1"), "head")
            .join(vocab.withColumnRenamed("word", "tail").withColumnRenamed("frequency", "f2"), "tail"))
    best = both.groupBy("word").agg(F.max(F.struct(F.least("f1", "f2").alias("f"), "head", "tail"))
                                    .alias("best"))
    return best.select("word", F.concat_ws(" ", "best.head", "best.tail").alias("replacement"))


def correction_map(unknown: DataFrame, vocabulary: DataFrame, long_word: int = 6,
                   min_key: int = 1) -> DataFrame:
    """(word, replacement) for distinct unrecognized words; replacement null when none fits.

    ``vocabulary`` has word and frequency.
    """
    unknown = unknown.select("word").distinct().withColumn(
        "max_distance", F.when(F.length("word") > long_word, 2).otherwise(1))
    vocab = vocabulary.withColumn("max_distance", F.lit(2))
    left = deletion_keys(unknown, min_key=min_key)
    right = deletion_keys(vocab.select("word", "max_distance"), min_key=min_key) \
        .withColumnRenamed("word", "candidate")
    pairs = join_checked(left, right, "key").select("word", "candidate").distinct()
    scored = (pairs.join(unknown.select("word", "max_distance"), "word")
              .join(vocabulary.withColumnRenamed("word", "candidate"), "candidate")
              .withColumn("distance", F.levenshtein("word", "candidate"))
              .where(F.col("distance") <= F.col("max_distance")))
    best = scored.groupBy("word").agg(F.min(F.struct(
        "distance", (-F.col("frequency")).alias("neg_frequency"), "candidate")).alias("best"))
    close = best.select("word", F.col("best.candidate").alias("close"))
    split = split_words(unknown.select("word"), vocabulary).withColumnRenamed("replacement", "split")
    return (unknown.select("word").join(close, "word", "left").join(split, "word", "left")
            .select("word", F.coalesce("close", "split").alias("replacement")))


def correct_queries(events: DataFrame, vocabulary: DataFrame, long_word: int = 6) -> DataFrame:
    """Correct each cleaned query; events whose corrected query is empty are dropped.

    ``events`` needs partition_id, log_offset and query (cleaned); other
    columns are kept. Adds original_query, replaced (words changed) and
    discarded (words dropped).
    """
    words = events.select("partition_id", "log_offset",
                          F.posexplode(F.split("query", " ")).alias("position", "word"))
    # The vocabulary and the corrections are small (distinct words); they are
    # materialized once so size checks and joins do not re-derive them.
    vocabulary = cut_lineage(vocabulary)
    recognized = vocabulary.select("word").withColumn("known", F.lit(True))
    flagged = join_checked(words, recognized, "word", "left")
    unknown = flagged.where(F.col("known").isNull() & F.col("word").rlike("[a-z]")) \
        .select("word").distinct()
    fixes = join_checked(flagged, cut_lineage(correction_map(unknown, vocabulary, long_word)),
                         "word", "left")
    fixed = fixes.withColumn(
        "new_word", F.when(F.col("known") | ~F.col("word").rlike("[a-z]"), F.col("word"))
        .otherwise(F.col("replacement")))
    rebuilt = fixed.groupBy("partition_id", "log_offset").agg(
        F.array_sort(F.collect_list(F.struct("position", "new_word", "word"))).alias("parts"))
    new_words = F.flatten(F.transform(F.filter("parts", lambda p: p["new_word"].isNotNull()),
                                      lambda p: F.split(p["new_word"], " ")))
    rebuilt = rebuilt.select(
        "partition_id", "log_offset",
        F.array_join(F.array_distinct(new_words), " ").alias("corrected"),
        F.transform(F.filter("parts", lambda p: p["new_word"].isNotNull() & (p["new_word"] != p["word"])),
                    lambda p: F.concat(p["word"], F.lit(">"), p["new_word"])).alias("replaced"),
        F.transform(F.filter("parts", lambda p: p["new_word"].isNull()), lambda p: p["word"]).alias("discarded"))
    return (events.withColumnRenamed("query", "original_query")
            .join(rebuilt, ["partition_id", "log_offset"])
            .withColumnRenamed("corrected", "query")
            .where(F.col("query") != ""))
