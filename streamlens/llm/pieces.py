"""Encoding texts as SentencePiece ids with a relational lattice, and decoding them."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from streamlens.session import cut_lineage

TEXTS_AT_ONCE = 200  # texts that a task holds as Python strings
TALLIED_UNITS = 2 ** 17  # distinct units that a task gathers before it passes them on
REMEMBERED_UNITS = 2 ** 16  # units of up to 100 characters whose ids a task keeps at hand, and as many older ones
UNITS_PER_TASK = 50_000
LONG_UNIT = 1_000  # characters; the fold copies its state at every step, so longer units are merged in place


@dataclass
class PieceModel:
    """The pieces of a model file, with spaces as spaces; byte pieces stand for characters without a piece."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]
    merges: bool
    unknown: int
    raw: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        kind = proto.SentencePiece
        pieces, byte_ids, raw, unknown = [], [0] * 256, [], 0
        for i, p in enumerate(proto.pieces):
            text = p.piece.replace("▁", " ")
            if p.type == kind.BYTE:
                byte_ids[int(p.piece[1:-1], 16)] = i
                raw.append(bytes([int(p.piece[1:-1], 16)]))
                continue
            if p.type == kind.UNKNOWN:
                unknown = i
            if p.type in (kind.NORMAL, kind.USER_DEFINED):
                pieces.append((text, i, p.score))
            raw.append(text.encode() if p.type in (kind.NORMAL, kind.USER_DEFINED) else b"")
        return cls(pieces, byte_ids if any(byte_ids) else [unknown] * 256,
                   proto.trainer_spec.model_type == proto.trainer_spec.BPE, unknown, raw)

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {p: i for p, i, _ in self.pieces}

    @cached_property
    def costs(self) -> dict[str, float]:
        return {p: -s for p, _, s in self.pieces}

    @cached_property
    def alphabet(self) -> np.ndarray:
        """A number for every character that stands beside another in a piece; 0 for the others and the last entry."""
        found = sorted({ord(c) for p, _, _ in self.pieces if len(p) > 1 for c in p})
        numbers = np.zeros(max(found, default=0) + 2, np.int64)
        numbers[found] = np.arange(1, len(found) + 1)
        return numbers

    @cached_property
    def joined(self) -> np.ndarray:
        """One bit for every two characters of the alphabet: whether they stand side by side in a piece.

        No piece holds a space after another character, so words are apart.
        """
        size = int(self.alphabet.max()) + 1
        bits = np.zeros((size, size), bool)
        for pair in {p[i:i + 2] for p, _, _ in self.pieces for i in range(len(p) - 1)}:
            bits[tuple(self.alphabet[[ord(c) for c in pair]])] = pair[1] != " " or pair == "  "
        return np.packbits(bits, bitorder="little")

    @cached_property
    def reach(self) -> dict[str, int]:
        """The length of the longest piece that begins with four given characters."""
        return {p[:4]: len(p) for p in sorted(self.numbers, key=len) if len(p) > 3}

    @cached_property
    def longest(self) -> int:
        return max(len(p) for p, _, _ in self.pieces)

    def units(self, text: str) -> list[str]:
        """A marked text cut wherever no piece holds both neighbours, so that no piece crosses a cut."""
        if not text:
            return []
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        numbers = self.alphabet.take(codes, mode="clip")
        pairs = numbers[:-1] * (int(self.alphabet.max()) + 1) + numbers[1:]
        whole = self.joined.take(pairs >> 3) >> (pairs & 7).astype(np.uint8) & 1
        places = np.arange(len(codes))
        places[1:] += np.cumsum(whole == 0)
        gap = next(c for c in map(chr, count()) if c not in text)
        spaced = np.full(places[-1] + 1, ord(gap), np.uint32)
        spaced[places] = codes
        return spaced.tobytes().decode("utf-32-le").split(gap)

    def merge(self, unit: str) -> list[int]:
        """The ids of a long unit of a BPE model: the rule of ``merged``, with marks that change in place."""
        start, size, order = array("q"), array("q"), array("d")
        costs = self.costs
        for i in range(len(unit)):
            for n in range(2, min(self.longest, len(unit) - i) + 1):
                if (cost := costs.get(unit[i:i + n])) is not None:
                    start.append(i), size.append(n), order.append(cost)
        marks = bytearray(b"\1") * (len(unit) + 1)
        first = np.asarray(start)
        for k in np.lexsort((-first, first + np.asarray(size), np.asarray(order))):
            i, j = start[k], start[k] + size[k]
            if marks[i] and marks[j] and marks.count(1, i + 1, j) == 1:
                marks[i + 1:j] = bytes(j - i - 1)
        ends = np.flatnonzero(np.frombuffer(marks, np.uint8)).tolist()
        return [self.numbers[unit[i:j]] for i, j in zip(ends, ends[1:])]


class UnitCodes(dict):
    """The ids of units as bytes, found from the pieces that may follow each other.

    ``follows`` is a broadcast: the followers of every piece, and those of the
    start of a unit under the number after the last piece's. A limited number of
    units is remembered; those not asked for since the last limit go first.
    """

    def __init__(self, model: PieceModel, follows: Broadcast):
        super().__init__()
        self.model, self.follows, self.older = model, follows, {}

    def __missing__(self, unit: str) -> bytes:
        code = self.older.get(unit)
        if code is None:
            code = array("i", self.path(unit)).tobytes()
        if len(unit) <= 100:
            if len(self) >= REMEMBERED_UNITS:
                self.older = dict(self)
                self.clear()
            self[unit] = code
        return code

    def path(self, unit: str) -> list[int]:
        """The only way through a unit on which every piece may follow the one before it."""
        model, numbers, reach, follows = self.model, self.model.numbers, self.model.reach, self.follows.value
        if len(unit) == 1 and unit not in numbers:
            return [model.byte_ids[b] for b in unit.encode()]
        if len(unit) > LONG_UNIT:
            return model.merge(unit)
        ids, ends, dead = [len(model.raw)], [0], set()
        at, size = 0, reach.get(unit[:4], 3)
        while at < len(unit):
            size = min(size, len(unit) - at)
            while size:
                i = numbers.get(unit[at:at + size])
                if i is not None and chr(i) in follows.get(ids[-1], "") and (at + size, i) not in dead:
                    break
                size -= 1
            if size:
                at += size
                ids.append(i)
                ends.append(at)
                size = reach.get(unit[at:at + 4], 3)
            else:  # no piece fits here: go back and try a shorter one before it
                dead.add((ends.pop(), ids.pop()))
                at, size = ends[-1], at - ends[-1] - 1
        return ids[1:]


def lattice(units: DataFrame, model: PieceModel) -> DataFrame:
    """One row per distinct ``unit``: ``edges``, the pieces found in it as (order, end, back, start, id).

    Every substring no longer than the longest piece is looked up in the piece
    table; ``order`` is the negative score, ``back`` the negative start. Characters without a piece get an
    edge with a null id. Partitioned by unit, the edges are regrouped without
    another shuffle.
    """
    table = F.broadcast(units.sparkSession.createDataFrame(
        [(p, i, -s) for p, i, s in model.pieces], "piece string, id int, order double"))
    return (
        units.select("unit", F.explode(F.sequence(F.lit(0), F.length("unit") - 1)).alias("start"))
        .select("unit", "start", F.explode(F.sequence(F.lit(1), F.least(
            F.lit(model.longest), F.length("unit") - F.col("start")))).alias("size"))
        .select("unit", "start", (F.col("start") + F.col("size")).alias("end"),
                F.substring("unit", F.col("start") + 1, F.col("size")).alias("piece"))
        .join(table, "piece", "left").where("id is not null or end = start + 1")
        .groupBy("unit").agg(F.sort_array(F.collect_list(F.struct(
            F.coalesce("order", F.lit(1e9)).alias("order"), "end", (-F.col("start")).alias("back"), "start", "id")))
            .alias("edges"))
    )


def spelled(unit: Column, edge: Column, model: PieceModel) -> Column:
    """The ids of an edge: its piece, or the byte pieces of a character that has none."""
    code = F.hex(F.substring(unit, edge["start"] + 1, F.lit(1)).cast("binary"))
    of_bytes = F.transform(F.sequence(F.lit(1), F.length(code), F.lit(2)), lambda i: F.get(
        F.array(*map(F.lit, model.byte_ids)), F.conv(F.substring(code, i, F.lit(2)), 16, 10).cast("int")))
    return F.when(edge["id"].isNull(), of_bytes).otherwise(F.array(edge["id"]))


def merged(unit: Column, edges: Column) -> Column:
    """The edges of a unit's encoding by merge order, the rule of BPE models, as a fold over the lattice.

    The state marks where pieces begin with 1. Edges come best score first, and
    leftmost end first among equal scores; one that spans exactly two pieces
    merges them. A piece has no better score than its parts, so one pass finds
    every merge. Runs of spaces have one score for all lengths: there the order
    of ends, shorter pieces first, finishes each run from the left.
    """
    def spans(marks: Column, edge: Column, pattern: str) -> Column:
        return F.substring(marks, edge["start"] + 1, edge["end"] - edge["start"] + 1).rlike(pattern)

    marks = F.aggregate(
        F.filter(edges, lambda e: e["end"] > e["start"] + 1), F.repeat(F.lit("1"), F.length(unit) + 1),
        lambda marks, e: F.when(spans(marks, e, "^10*10*1$"), F.concat(
            F.substring(marks, F.lit(1), e["start"] + 1), F.repeat(F.lit("0"), e["end"] - e["start"] - 1),
            F.substring(marks, e["end"] + 1, F.length(marks)))).otherwise(marks))
    return F.get(F.transform(F.array(marks), lambda m: F.filter(edges, lambda e: spans(m, e, "^10*1$"))), F.lit(0))


def most_likely(unit: Column, edges: Column) -> Column:
    """The edges of a unit's encoding with the best sum of scores, the rule of unigram models: Viterbi as a fold.

    The state holds the cheapest way to every position so far: its cost and
    its last edge. A second fold walks back from the end.
    """
    edge = "struct<order:double,end:int,back:int,start:int,id:int>"
    way = f"struct<cost:double,edge:{edge}>"
    ways = F.aggregate(
        F.sequence(F.lit(1), F.length(unit)),
        F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(None).cast(edge).alias("edge"))).cast(f"array<{way}>"),
        lambda ways, i: F.concat(ways, F.array(F.array_min(F.transform(
            F.filter(edges, lambda e: e["end"] == i),
            lambda e: F.struct((F.get(ways, e["start"])["cost"] + e["order"]).alias("cost"), e.alias("edge")))).cast(way))))
    return F.get(F.transform(F.array(ways), lambda w: F.aggregate(
        F.sequence(F.length(unit), F.lit(1), F.lit(-1)), F.array().cast(f"array<{edge}>"),
        lambda path, i: F.when(F.coalesce(F.get(path, F.size(path) - 1)["start"], F.length(unit)) == i,
                               F.concat(path, F.array(F.get(w, i)["edge"]))).otherwise(path))), F.lit(0))


def unit_codes(units: DataFrame, model: PieceModel) -> DataFrame:
    """The piece ids of every distinct ``unit``."""
    path = (merged if model.merges else most_likely)(F.col("unit"), F.col("edges"))
    found = lattice(units, model).select("unit", path.alias("path"))
    in_order = F.sort_array(F.transform("path", lambda e: F.struct(
        e["start"].alias("start"), spelled(F.col("unit"), e, model).alias("ids"))))
    return found.select("unit", F.flatten(F.transform(in_order, lambda e: e["ids"])).alias("ids"))


def marked(text: Column) -> Column:
    """The text as the model sees it: one space before it, and its space sign as a space; null is empty."""
    text = F.translate(F.coalesce(text, F.lit("")), "▁", " ")
    return F.when(text == "", text).otherwise(F.concat(F.lit(" "), text))


def followers(codes: DataFrame, model: PieceModel) -> dict[int, str]:
    """Which pieces stand after each piece, or at the start of a unit, in the given ``ids``.

    The ids of the followers are the characters of a string, so every two
    pieces that meet take two bytes. Their number is bounded by the model.
    """
    chain = F.concat(F.array(F.lit(len(model.raw))), "ids")
    pairs = codes.select(F.explode(F.arrays_zip(
        F.slice(chain, 1, F.size("ids")).alias("left"), F.col("ids").alias("right"))).alias("p")).select("p.*")
    found = pairs.distinct().groupBy("left").agg(F.collect_list("right").alias("right"))
    return {r.left: "".join(map(chr, r.right)) for r in found.collect()}


def encode_texts(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``ids``, the piece ids of its text.

    Every distinct unit, a part of a word that no piece crosses, is encoded once
    by the lattice. Texts are never shuffled. With a BPE model tasks get the
    pairs of pieces that stand side by side in the units' encodings: merges
    inside two neighbouring pieces don't depend on what is around them, so a
    way through a unit on which all neighbours are such pairs is its encoding.
    With a unigram model, whose best path has no such rule, each document gets
    its units' ids by a join.

    Null and empty texts have no ids, repeated rows are encoded alike, an empty
    table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), marked(F.col(text_col)).alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()

        def found():
            return pa.RecordBatch.from_arrays([pa.array(
                [u for u in seen if not model.merges or len(u) <= LONG_UNIT], pa.string())], ["unit"])

        for batch in few_at_once(batches):
            for text in batch["text"].to_pylist():
                seen.update(model.units(text))
                if len(seen) > TALLIED_UNITS:
                    yield found()
                    seen.clear()
        yield found()

    units = cut_lineage(rows.select("text").mapInArrow(gather, "unit string").distinct(), "units")
    spread = max(spark.sparkContext.defaultParallelism, units.count() // UNITS_PER_TASK)
    codes = unit_codes(units.repartition(spread, "unit"), model)
    if not model.merges:
        return joined_codes(rows, codes, model).withColumnRenamed("id", id_col)
    table = UnitCodes(model, spark.sparkContext.broadcast(followers(codes, model)))  # filled by each task

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_at_once(batches):
            found = [b"".join(map(table.__getitem__, model.units(t))) for t in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch["id"], ids], ["id", "ids"])

    return rows.mapInArrow(encode, StructType([
        rows.schema["id"], StructField("ids", ArrayType(IntegerType()))])).withColumnRenamed("id", id_col)


def few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are in memory as Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def joined_codes(rows: DataFrame, codes: DataFrame, model: PieceModel) -> DataFrame:
    """Rows of ``id`` and ``text`` as ``id`` and ``ids``, with the ids of every unit joined to its places."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([model.units(t) for t in texts], dtype=object)

    keyed = rows.withColumn("key", F.sha2("text", 256))
    found = (keyed.select("key", "text").distinct().select("key", F.posexplode(split("text")).alias("at", "unit"))
             .join(codes, "unit").groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("found"))
             .select("key", F.flatten("found.ids").alias("ids")))
    return keyed.join(found, "key", "left").select("id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))


def decoded(ids: Column, model: PieceModel) -> Column:
    """The text of an array of piece ids; null for null, bytes that are no UTF-8 as replacement characters.

    The bytes of the pieces are joined as characters of ISO-8859-1, which has one for every byte.
    """
    pieces = F.split(F.lit("▁".join(raw.decode("latin-1") for raw in model.raw)), "▁")
    joined = F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")
    return F.regexp_replace(F.make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string")), "^ ", "")
