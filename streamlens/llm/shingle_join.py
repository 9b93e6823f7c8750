"""Near-duplicate texts: a similarity join on word shingles through an LSH forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import connected_components
from streamlens.llm.shingles import chunks, shingle_hashes, text_digests, word_hashes
from streamlens.session import cut_lineage

WIDTH = 5
MIN_JACCARD = 0.8
HASHES = 128
TREES = 40
LEVELS = 8
RECALL = 0.999
BLOCK_SIGNATURES = 2_000
BLOCK_TEXTS = 400
BLOCK_WORDS = 400_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_TREE_HASHES = np.stack([_RANDOM.permutation(HASHES)[:LEVELS] for _ in range(TREES)])


def prefix_depth(min_jaccard: float, recall: float = RECALL, pairs: int = 50_000) -> int:
    """How many levels two trie labels must share: the most that still reach the recall.

    The search starts at the longest prefix and shortens it until pairs at the
    threshold share a prefix in some tree often enough. That is measured on
    drawn signatures, because trees have hashes in common. Two texts agree in a
    hash as often as they are similar, whatever the other texts are.
    """
    agree = np.random.default_rng(11).random((pairs, HASHES)) < min_jaccard
    depth = LEVELS
    while depth > 1:
        met = np.zeros(pairs, bool)
        for hashes in _TREE_HASHES:
            met |= agree[:, hashes[:depth]].all(axis=1)
        if met.mean() >= recall:
            break
        depth -= 1
    return depth


def signatures(batches, width: int = WIDTH):
    """For batches of (id, text): two digests, the number of words and the min-hash signature."""
    for batch in batches:
        parts = []
        for run in chunks(batch["text"]):
            words, counts = word_hashes(run)
            shingles, per_text = shingle_hashes(words, counts, width)
            signature = np.zeros((len(run), HASHES), np.uint8)
            full = np.flatnonzero(per_text)
            if len(full):
                starts, short = (np.cumsum(per_text) - per_text)[full], (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(HASHES):
                    signature[full, k] = np.minimum.reduceat(short * _FACTORS[k] + _TERMS[k], starts) & np.uint32(255)
            digests = text_digests(words, counts).view(np.int64)
            parts.append(pd.DataFrame({"digest": digests[:, 0], "check": digests[:, 1], "words": counts,
                                       "signature": [row.tobytes() for row in signature]}))
        if parts:
            yield pd.concat(parts, ignore_index=True).assign(id=batch["id"].array)


def tree_labels(batches, depth: int):
    """For batches of (id, signature): one label per tree, its first ``depth`` levels as a number."""
    for batch in batches:
        if len(batch):
            signature = np.frombuffer(b"".join(batch["signature"]), np.uint8).reshape(-1, HASHES)
            labels = np.ascontiguousarray(signature[:, _TREE_HASHES]).view(">i8").astype(np.int64)
            yield pd.DataFrame({"tree": np.tile(np.arange(TREES, dtype=np.int32), len(batch)),
                                "prefix": labels[:, :, 0].ravel() >> (8 * (LEVELS - depth)),
                                "id": np.repeat(batch["id"].to_numpy(), TREES)})


def signature_links(batches, least: int):
    """For signatures sorted by block: links that connect all texts whose signatures agree in ``least`` hashes.

    Texts reached already are not compared with one another, so a block of
    near copies takes few comparisons and gives fewer links than texts.
    """
    def links(ids: np.ndarray, signature: np.ndarray) -> pd.DataFrame:
        found = []
        while len(ids) > 1:
            reached, ids, signature = [(ids[0], signature[0])], ids[1:], signature[1:]
            while reached and len(ids):
                id_, own = reached.pop()
                close = np.count_nonzero(signature == own, axis=1) >= least
                if close.any():
                    found += [(id_, other) for other in ids[close]]
                    reached += zip(ids[close], signature[close])
                    ids, signature = ids[~close], signature[~close]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    key, ids, rows = None, [], []
    for batch in batches:
        out = []
        for *own, id_, signature in zip(*(batch[c] for c in ("tree", "prefix", "low", "high", "id", "signature"))):
            if own != key:
                if len(ids) > 1:
                    out.append(links(np.array(ids), np.frombuffer(b"".join(rows), np.uint8).reshape(-1, HASHES)))
                key, ids, rows = own, [], []
            ids.append(id_)
            rows.append(signature)
        if out:
            yield pd.concat(out, ignore_index=True)
    if len(ids) > 1:
        yield links(np.array(ids), np.frombuffer(b"".join(rows), np.uint8).reshape(-1, HASHES))


def candidate_links(unique: DataFrame, min_jaccard: float) -> DataFrame:
    """Links (a, b) between texts that share a trie prefix and whose signatures agree enough.

    All texts under a prefix are compared, in pairs of blocks of bounded size.
    Trees that bring the same texts together are compared once.
    """
    depth = prefix_depth(min_jaccard)
    least = int(np.ceil(HASHES * (min_jaccard - 4 * (min_jaccard * (1 - min_jaccard) / HASHES) ** 0.5)))
    labels = unique.select("id", "signature").mapInPandas(
        lambda batches: tree_labels(batches, depth), "tree int, prefix long, id long")
    shared = (labels.groupBy("tree", "prefix")
              .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"), F.max("id").alias("last"),
                   F.bit_xor(F.xxhash64("id")).alias("members"))
              .where("n > 1").groupBy("n", "first", "last", "members")
              .agg(F.min(F.struct("tree", "prefix")).alias("label"))
              .select("label.*", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("blocks")))
    side = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (labels.join(shared, ["tree", "prefix"]).withColumn("side", side)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where((F.col("blocks") == 1) | (F.col("side") != F.col("other")))
            .select("tree", "prefix", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "id")
            .join(unique.select("id", "signature"), "id")
            .repartition("tree", "prefix", "low", "high").sortWithinPartitions("tree", "prefix", "low", "high", "id")
            .mapInPandas(lambda batches: signature_links(batches, least), "a long, b long").distinct())


def _linked(texts: list[np.ndarray], min_jaccard: float) -> np.ndarray:
    """Matrix of the pairs of shingle sets whose Jaccard similarity reaches the threshold."""
    sizes = np.array([len(t) for t in texts])
    names, members = np.unique(np.concatenate(texts), return_inverse=True)
    starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(names), bool)
    out = np.zeros((len(texts), len(texts)), bool)
    for i, (start, size) in enumerate(zip(starts, sizes)):
        marked[members[start:start + size]] = True
        shared = np.add.reduceat(marked[members], starts, dtype=np.int64)
        out[i] = shared / (sizes + size - shared) >= min_jaccard
        marked[members[start:start + size]] = False
    np.fill_diagonal(out, False)
    return out


def verified_links(batches, width: int, min_jaccard: float):
    """For texts sorted by block pair: words linked to each text, and the least text it reaches there."""
    def result(rows: list) -> pd.DataFrame:
        ids, copies = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        side = np.array([r[2] for r in rows])
        links = _linked([r[3] for r in rows], min_jaccard)
        if len(set(side)) > 1:
            links &= side[:, None] != side[None, :]
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root
            root = np.minimum(root, np.where(links, root[None, :], root[:, None]).min(axis=1))
        return pd.DataFrame({"id": ids, "n_links": links @ copies, "root": root})

    key, rows = None, []
    for batch in batches:
        sets = []
        for run in chunks(batch["text"]):
            shingles, per_text = shingle_hashes(*word_hashes(run), width)
            sets += [np.unique(s) for s in np.split(shingles, np.cumsum(per_text)[:-1])]
        for *own, id_, copies, side, shingles in zip(batch["candidate"], batch["low"], batch["high"], batch["id"],
                                                     batch["copies"], batch["side"], sets):
            if own != key and rows:
                yield result(rows)
                rows = []
            key = own
            rows.append((id_, copies, side, shingles))
    if rows:
        yield result(rows)


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = WIDTH, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """One row per document: id, class_id, copy_id, n_links and kept.

    Documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``min_jaccard``. ``n_links`` counts the
    other documents linked directly, ``class_id`` is the smallest id reachable
    by links and ``copy_id`` the smallest id with the same words. A text of
    fewer words is one shingle. Texts without words (null ones too) are copies
    of one another. A row with a null id is compared through its copies only.
    Ids are integers and expected to be unique; rows that repeat one with the
    same text count as copies. An empty table gives no rows; other columns are
    ignored.

    Copies are combined first. The remaining texts that share a prefix in a
    trie are candidates, and candidates whose signatures agree enough are
    grouped. Inside a group all pairs are compared
    on their whole shingle sets, in blocks of bounded size, so links that the
    forest did not propose are found too and no pair leaves a task. The texts
    of the candidates come by a merge join at every size, so the cost grows evenly.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(rows.mapInPandas(
        lambda batches: signatures(batches, width),
        "digest long, check long, words long, signature binary, id long"), "signatures")
    copies = cut_lineage(signed.groupBy("digest", "check").agg(
        F.min("id").alias("copy_id"), F.count(F.lit(1)).alias("copies")), "copies")
    unique = cut_lineage(
        signed.where("words > 0").join(copies.where("copy_id is not null"), ["digest", "check"])
        .where("id = copy_id").select("id", "words", "copies", "signature").dropDuplicates(["id"]), "unique-texts")

    close = candidate_links(unique, min_jaccard)
    groups = cut_lineage(connected_components(close.select(F.col("a").alias("src"), F.col("b").alias("dst")))
                         .join(unique.select("id", "words", "copies"), "id"), "candidate-groups")
    blocks = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("words") / BLOCK_WORDS)).cast("int").alias("n"))
    placed = groups.join(blocks, "component").select(
        "id", "copies", F.col("component").alias("candidate"), "n",
        F.pmod(F.xxhash64("id"), F.col("n")).cast("int").alias("side"))
    found = cut_lineage(
        rows.join(placed.hint("merge"), "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("candidate", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"),
                "id", "copies", "side", "text")
        .repartition("candidate", "low", "high").sortWithinPartitions("candidate", "low", "high", "id")
        .mapInPandas(lambda batches: verified_links(batches, width, min_jaccard),
                     "id long, n_links long, root long"), "links")
    classes = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    linked = found.groupBy("id").agg(F.sum("n_links").alias("linked")).join(classes, "id", "left")
    classes = copies.join(linked.withColumnRenamed("id", "copy_id"), "copy_id", "left")
    return (signed.select("id", "digest", "check").join(classes, ["digest", "check"])
            .select(F.col("id").alias(id_col), F.coalesce("component", "copy_id").alias("class_id"), "copy_id",
                    (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                    F.coalesce(F.col("id") == F.coalesce("component", "copy_id"), F.col("copy_id").isNull()).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = WIDTH, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """The documents that stay when each group of near-duplicates keeps the one with the smallest id."""
    dropped = near_duplicate_texts(docs, id_col, text_col, width, min_jaccard).where(
        ~F.col("kept") & F.col(id_col).isNotNull()).select(F.col(id_col).alias("__dropped"))
    return docs.join(dropped.hint("merge"), F.col(id_col) == F.col("__dropped"), "left_anti")
