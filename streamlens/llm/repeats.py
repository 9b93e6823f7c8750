"""Remove long passages that a text shares with documents of smaller ids.

Comparing every text with an automaton of all others would take work that
grows with the square of the corpus. Texts therefore meet only where they can
agree: every window of ``width`` words is filed under the least hash of the
short word runs in it (its anchor), which equal windows have in common. All
consecutive windows of a text under one anchor form a strip. The strips of an
anchor are the reference shard of a suffix automaton, and are streamed through it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.shingles import chunks, mix, word_spans
from streamlens.session import cut_lineage

WIDTH = 50
# Words of the runs whose hashes are the anchors.
ANCHOR_WORDS = 8
# Anchors with more distinct strips than this are compared in blocks of windows instead.
SHARD_STRIPS = 500
# Windows of a block, at most.
BLOCK = 8
# Tasks that share the documents of one very common window.
SALTS = 16

_BYTE = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


class RunHashes:
    """Hashes of any runs of a sequence of 64-bit values, from one pass over it."""

    def __init__(self, values: np.ndarray):
        self.inverse = np.full(len(values) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers = np.full(len(values) + 1, _BASE, np.uint64)
        powers[0] = self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1])])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def hashed_words(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, case kept, and the number of words of each text."""
    data, starts, ends, counts = word_spans(encoded)
    return RunHashes(_BYTE[data])(starts, ends), counts


def running_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_strips(encoded: list[bytes], width: int) -> pd.DataFrame:
    """The strips of the texts: text (its index), anchor, digest of all words, start and number of windows."""
    words, counts = hashed_words(encoded)
    short = min(ANCHOR_WORDS, width)
    if len(words) < width:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ["text", "anchor", "digest", "start", "windows"]})
    hashes = RunHashes(words)
    at = np.arange(len(words) - short + 1)
    least = running_least(hashes(at, at + short), width - short + 1)
    text_of = np.repeat(np.arange(len(counts)), counts)
    firsts = np.arange(len(least))
    inside = text_of[firsts] == text_of[firsts + width - 1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (text_of[1:len(least)] != text_of[:len(least) - 1])
    start = np.flatnonzero(begins)
    # A strip ends where the next one begins, or before the first window that reaches over the text's end.
    stops = np.flatnonzero(begins | ~inside)
    stop = np.append(stops, len(least))[np.searchsorted(stops, start, side="right")]
    text = text_of[start]
    return pd.DataFrame({
        "text": text, "anchor": least[start].view(np.int64),
        "digest": hashes(start, stop + width - 1).view(np.int64),
        "start": start - (np.cumsum(counts) - counts)[text], "windows": stop - start})


def strip_blocks(hashes: RunHashes, anchor: int, start: int, windows: int, width: int) -> list[tuple[int, int, int]]:
    """A strip cut into blocks of up to ``BLOCK`` windows: key, start and number of windows.

    Blocks are cut by where the anchor stands in a window, and a block's key is the hash of
    the words that all windows of such a block have in common. Equal windows therefore have the same key.
    """
    short = min(ANCHOR_WORDS, width)
    begins = np.arange(start, start + windows)
    runs = np.arange(start, start + windows + width - short)
    found = runs[hashes(runs, runs + short).view(np.int64) == anchor]
    at = found[np.searchsorted(found, begins)]
    before = (at - begins) // BLOCK * BLOCK
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (before[1:] != before[:-1])))
    at, before = at[first], before[first]
    keys = hashes(at - before, at - np.minimum(before + BLOCK - 1, width - short) + width).view(np.int64)
    return list(zip(keys.tolist(), begins[first].tolist(), np.diff(np.append(first, windows)).tolist()))


class SuffixAutomaton:
    """All runs of the word sequences added so far, as states reached word by word."""

    def __init__(self):
        self.steps, self.link, self.size = [{}], [-1], [0]
        self.last, self.sequences = 0, 0

    def _append(self, word: int) -> None:
        steps, link, size = self.steps, self.link, self.size
        new, at = len(steps), self.last
        steps.append({}), link.append(0), size.append(size[at] + 1)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            found = steps[at][word]
            if size[found] > size[at] + 1:  # runs of different length end here: keep the shorter ones apart
                twin = len(steps)
                steps.append(dict(steps[found])), link.append(link[found]), size.append(size[at] + 1)
                link[found] = twin
                while at >= 0 and steps[at].get(word) == found:
                    steps[at][word] = twin
                    at = link[at]
                found = twin
            link[new] = found
        self.last = new

    def add(self, words: list[int]) -> None:
        """Add a sequence; no run reaches from one sequence into the next."""
        for word in words:
            self._append(word)
        self.sequences += 1
        self._append((1 << 64) + self.sequences)

    def spans(self, words: list[int], width: int) -> list[tuple[int, int]]:
        """Maximal spans of ``words`` made of runs of ``width`` words or more that were added before."""
        steps, link, size = self.steps, self.link, self.size
        out, at, length = [], 0, 0
        for i, word in enumerate(words, 1):
            while at and word not in steps[at]:
                at = link[at]
                length = size[at]
            if word in steps[at]:
                at, length = steps[at][word], length + 1
            if length >= width:
                begin = out.pop()[0] if out and out[-1][1] >= i - length else i - length
                out.append((begin, i))
        return out


def shard_spans(rows, width: int):
    """Spans of the strips that also stand in a smaller id's strip of the same anchor.

    ``rows`` yields (anchor, id, version, start, words) in order of anchor and
    id. A document's strips are added only after all of them were looked up,
    and only when they hold something new.
    """
    anchor = doc = automaton = None
    pending: list[list[int]] = []
    for key, doc_id, version, start, words in rows:
        if key != anchor:
            anchor, doc, automaton, pending = key, doc_id, SuffixAutomaton(), []
        elif doc_id != doc:
            for strip in pending:
                automaton.add(strip)
            doc, pending = doc_id, []
        words = words.tolist()
        spans = automaton.spans(words, width)
        if spans != [(0, len(words))]:
            pending.append(words)
        for begin, end in spans:
            yield doc_id, version, start + begin, start + end


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                   shard_strips: int = SHARD_STRIPS) -> DataFrame:
    """Spans of words (begin, end) that a document shares with one of a smaller id.

    Returns id, version (a hash of the text, which tells rows of one id apart),
    begin and end. Spans of one document may overlap or touch.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).alias("text")).where("id is not null and text is not null")

    def strips_of(batches):
        for batch in batches:
            done = 0
            for encoded in chunks(batch["text"]):
                found = text_strips(encoded, width)
                owner = batch.iloc[done + found.pop("text").to_numpy()]
                done += len(encoded)
                yield found.assign(id=owner["id"].to_numpy(), version=owner["version"].to_numpy())

    strips = cut_lineage(texts.mapInPandas(
        strips_of, f"id {id_type}, version long, anchor long, digest long, start int, windows int"), "strips")

    # Equal strips first: all but those of the smallest id are repeated as a whole.
    equal = strips.groupBy("anchor", "digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    anchors = equal.groupBy("anchor").agg(F.count(F.lit(1)).alias("strips"), F.min("first").alias("least"),
                                          F.max("last").alias("most")).where("least < most")
    shared = cut_lineage(strips.join(
        equal.join(anchors.select("anchor", "strips"), "anchor").drop("last"), ["anchor", "digest"]), "shared-strips")
    copies = shared.where("id > first").select(
        "id", "version", F.col("start").alias("begin"), (F.col("start") + F.col("windows") + (width - 1)).alias("end"))

    # One of each group of equal strips is compared with the others of its anchor.
    wanted = shared.where("id = first and strips > 1").groupBy("id", "version").agg(
        F.collect_list(F.struct("anchor", "start", "windows", (F.col("strips") > shard_strips).alias("apart")))
        .alias("strips"))

    def words_of(batches):
        for batch in batches:
            for row in batch.itertuples():
                words, _ = hashed_words([row.text.encode("utf-8", "surrogatepass")])
                signed, hashes, out = words.view(np.int64), RunHashes(words), []
                for strip in row.strips:
                    at, n = strip["start"], strip["windows"]
                    if strip["apart"]:
                        firsts = np.arange(at, at + n)
                        windows = hashes(firsts, firsts + width).view(np.int64)
                        out += [(key, begin, None, windows[begin - at:begin - at + size])
                                for key, begin, size in strip_blocks(hashes, strip["anchor"], at, n, width)]
                    else:
                        out.append((strip["anchor"], at, signed[at:at + n + width - 1], None))
                yield pd.DataFrame(out, columns=["anchor", "start", "words", "windows"]).assign(
                    id=row.id, version=row.version)

    pieces = cut_lineage(texts.join(wanted, ["id", "version"]).mapInPandas(
        words_of, f"id {id_type}, version long, anchor long, start int, words array<long>, windows array<long>"),
        "strip-words")

    def stream(batches):
        rows = (row for batch in batches for row in zip(*(batch[c] for c in ["anchor", "id", "version", "start", "words"])))
        found = list_in_blocks(shard_spans(rows, width))
        for block in found:
            yield pd.DataFrame(block, columns=["id", "version", "begin", "end"])

    matched = (pieces.where("words is not null").repartition("anchor").sortWithinPartitions("anchor", "id")
               .mapInPandas(stream, f"id {id_type}, version long, begin int, end int"))

    # Anchors with very many strips: their blocks are treated like strips, under keys that fewer texts share.
    blocks = pieces.where("windows is not null").select(
        "id", "version", "anchor", "start", "windows", F.xxhash64("windows").alias("digest"))
    alike = blocks.groupBy("anchor", "digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    keys = alike.groupBy("anchor").agg(F.count(F.lit(1)).alias("blocks"), F.min("first").alias("least"),
                                       F.max("last").alias("most")).where("least < most")
    met = cut_lineage(blocks.join(alike.join(keys.select("anchor", "blocks"), "anchor").drop("last"),
                                  ["anchor", "digest"]), "shared-blocks")
    same = met.where("id > first").select(
        "id", "version", F.col("start").alias("begin"), (F.col("start") + F.size("windows") + (width - 1)).alias("end"))

    # Where blocks differ, every window goes under its own hash, so equal ones combine before they meet.
    # What a window's documents have to know is one row, which goes to all tasks that hold some of them.
    windows = met.where("id = first and blocks > 1").select(
        "id", "version", "start", F.posexplode("windows").alias("at", "window")).withColumn(
        "salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    least = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    apart = windows.join(least, ["window", "salt"]).where("id > first").select(
        "id", "version", (F.col("start") + F.col("at")).alias("begin"),
        (F.col("start") + F.col("at") + width).alias("end"))
    return copies.unionByName(matched).unionByName(same).unionByName(apart)


def list_in_blocks(rows, size: int = 10_000):
    """The rows in lists of up to ``size``."""
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH,
                   shard_strips: int = SHARD_STRIPS) -> DataFrame:
    """Drop the words of passages of ``width`` words or more that also stand in a document of a smaller id.

    Returns one row per document: id, text (the kept words joined by one
    space), n_words and n_removed. Words are separated by ASCII white space and
    compared as they are. What counts as repeated is judged on the whole input,
    not on what is left of it.

    Null texts count as empty. Documents with a null id keep all words and take
    none from others. Rows of one id never take words from each other. An empty
    table gives no rows; other columns are ignored.
    """
    spans = repeated_spans(docs, id_col, text_col, width, shard_strips).groupBy("id", "version").agg(
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, spans):
            data = (text or "").encode("utf-8", "surrogatepass")
            words = data.split()
            kept, done, removed = [], 0, 0
            for span in found if found is not None else ():
                begin, end = max(span["begin"], done), span["end"]
                if end > begin:
                    kept += words[done:begin]
                    removed += end - begin
                    done = end
            out.append((b" ".join(kept + words[done:]).decode("utf-8", "surrogatepass"), len(words), removed))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    return texts.join(spans, ["id", "version"], "left").select(
        F.col("id").alias(id_col), cut("text", "spans").alias("cut")).select(id_col, "cut.*")
