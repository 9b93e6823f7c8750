"""Importance resampling against a plain version; all texts are made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from streamlens.llm import importance

SCHEMA = "doc_id long, text string, rank string, score string"  # rank and score clash with results' names


def features(text, width, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
            for n in range(1, width + 1) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, target, width=1, buckets=importance.BUCKETS, percent=10, least=20):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(features(text, width, buckets)[0])
    for text in target:
        wanted.update(features(text, width, buckets)[0])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
            for b in range(buckets)]
    rows = {}
    for doc_id, text in docs:
        found, words = features(text, width, buckets)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = (words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((-r[3], d) for d, r in rows.items() if r[0] >= least)
    rank = {d: k for k, (_, d) in enumerate(able[:percent * len(able) // 100], 1)}
    return {d: (*r, rank.get(d)) for d, r in rows.items()}


def made_up_texts(n):
    random = np.random.default_rng(7)
    words = ["River", "bridge", "l'été", "日本語", "x9", "BREAD", "road", "ſnow", "ıs", "a-b", "night"]
    return [(i, " ".join(random.choice(words, random.integers(0, 60)))) for i in range(n)] + [
        (n, None), (n + 1, ""), (n + 2, "word " * 50_000), (n + 3, "?! ... --")]


@pytest.mark.parametrize("width,percent", [(1, 10), (3, 50), (1, 0), (2, 100)])
def test_draw_equals_the_plain_version(spark, width, percent):
    docs, target = made_up_texts(400), ["bread road bread", None, "Night night x9"]
    got = importance.resample_to_target(
        spark.createDataFrame([(*d, "?", "?") for d in docs], SCHEMA).repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in got} == plain_draw(
        docs, target, width, percent=percent)


def test_equal_scores_are_ranked_by_id_and_null_ids_never_drawn(spark):
    rows = [(5, "river " * 30, "", "")] * 3 + [(None, "river " * 30, "", "")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    none = docs.limit(0)
    got = importance.resample_to_target(docs, none, percent=67).collect()
    assert sorted((r.doc_id, r["rank"]) for r in got if r["rank"]) == [(5, 1), (5, 2)] and len(got) == 6
    assert importance.resample_to_target(none, docs).count() == 0
