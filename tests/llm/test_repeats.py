"""Removal of repeated passages against a plain version; all texts are made up for the tests."""

import re

import numpy as np
import pytest

from streamlens.llm import repeats

SCHEMA = "doc_id long, text string, id string, spans string"  # id and spans clash with inner names


def plain_removal(docs, width):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in docs]
    first = {}
    for i, w in words:
        for k in range(len(w) - width + 1 if i is not None else 0):
            run = tuple(w[k:k + width])
            first[run] = min(first.get(run, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - width + 1 if i is not None else 0):
            if first[tuple(w[k:k + width])] < i:
                gone.update(range(k, k + width))
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def made_up_texts():
    """Texts that share passages of all lengths around the limit, in varying surroundings."""
    random = np.random.default_rng(4)
    source = [f"s{k}" for k in random.integers(0, 300, 400)]
    docs = []
    for i in range(250):
        text = []
        for _ in range(random.integers(1, 4)):
            text += [f"d{i}w{k}" for k in range(random.integers(0, 30))]
            at = random.integers(0, 350)
            text += source[at:at + random.integers(1, 90)]
        docs.append((int(i), "  ".join(text)))
    same = " ".join(source)
    return docs + [(300, same), (301, same), (301, same), (301, "other " + same), (302, same.upper()), (303, None), (304, ""),
                   (305, "la " * 3_000), (306, "la " * 2_000), (None, same), (307, "日本 語\x0b" * 40), (308, "日本 語 " * 45)]


@pytest.mark.parametrize("width,shard_strips", [(50, 500), (50, 3), (12, 500), (5, 0)])
def test_removal_equals_the_plain_version(spark, width, shard_strips):
    docs = made_up_texts()
    table = spark.createDataFrame([(*d, "?", "?") for d in docs], SCHEMA).repartition(4)
    got = repeats.remove_repeats(table, width=width, shard_strips=shard_strips).collect()
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got), key=str) == plain_removal(docs, width)
    assert sum(r.n_removed for r in got) > 5_000


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_automaton_finds_maximal_spans():
    automaton = repeats.SuffixAutomaton()
    automaton.add([1, 2, 3, 4, 5])
    automaton.add([5, 6, 7, 1, 2])
    assert automaton.spans([9, 2, 3, 4, 5, 6, 7, 8, 1, 2], 3) == [(1, 7)]
    assert automaton.spans([4, 5, 5, 6], 3) == []  # no run reaches from one sequence into the next


def test_blocks_are_few_and_equal_windows_share_a_key():
    """Near copies of one passage, each with another word changed."""
    passage, width = np.random.default_rng(7).integers(1, 1 << 63, 92, dtype=np.uint64), 50
    keys_of, blocks = {}, 0
    for changed in range(92):
        words = passage.copy()
        words[changed] = changed
        hashes = repeats.RunHashes(words)
        runs = np.arange(85)
        least = repeats.running_least(hashes(runs, runs + 8), width - 7).view(np.int64)
        for anchor in set(least.tolist()):
            at = np.flatnonzero(least == anchor)
            for key, start, n in repeats.strip_blocks(hashes, anchor, int(at[0]), len(at), width):
                blocks += 1
                for begin in range(start, start + n):
                    keys_of.setdefault(tuple(words[begin:begin + width]), set()).add(key)
    assert all(len(keys) == 1 for keys in keys_of.values())
    assert blocks < 92 * 43 / 4
