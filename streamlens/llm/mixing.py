"""Mixing sources to target weights: capped water-filling and seeded repetition of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.joins import join_checked
from streamlens.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
CELL_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def draw(id_col: str, seed: int) -> Column:
    """A seeded draw per document id, uniform over the non-negative longs."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)


def water_fill(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
               max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order (null last) take the weights in turn and share
    ``share`` times all words. A target stops at ``max_epochs`` times its
    source; the excess is shared by weight among the others until none is
    above. Sorted by cap per weight, the capped sources come first, so running
    sums give the final water level at once. The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    below = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("level", (share * F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("cap").over(below), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(below), F.lit(0.0))))
        .withColumn("water", F.min_by(F.when(F.col("fill") > F.col("level"), F.col("level")),
                                      F.when(F.col("fill") > F.col("level"), F.col("fill"))).over(everything))
        .select("source", "source_size",
                F.coalesce(F.least("cap", F.col("weight") * F.col("water")), F.col("cap")).alias("target"))
    )


def mix_plan(sized: DataFrame, weights=WEIGHTS, share: float = SHARE,
             max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """One row per source: source_size, target, whole repetitions, cut and top_up of the partial one.

    ``sized`` has source, size and draw. The partial repetition takes documents
    in the order of their draws until its words are reached. The cut is found
    in two steps: sums over 2^12 equal ranges of the draw, then a running sum
    inside the one range where the words run out, so no task sorts a source.
    The later document nearest to the words still missing then tops them up.
    """
    cells = sized.groupBy("source", F.shiftright("draw", 63 - CELL_BITS).alias("cell")).agg(
        F.sum("size").alias("cell_size"))
    cells = cut_lineage(cells, "mix-cells")
    targets = water_fill(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")),
                         weights, share, max_epochs)
    targets = cut_lineage(targets.withColumn("whole", F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")), "mix-targets")
    need = targets.select(F.col("source").alias("s"),
                          (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"))
    in_order = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    last_cell = (
        join_checked(cells.withColumn("before", F.coalesce(F.sum("cell_size").over(in_order), F.lit(0))),
                     need, F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("before") <= F.col("need")) & (F.col("need") < F.col("before") + F.col("cell_size")))
        .select("s", "cell", (F.col("need") - F.col("before")).alias("left"))
    )
    running = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    fits = F.col("words") <= F.col("left")
    edge = cut_lineage(
        join_checked(sized, last_cell, F.col("source").eqNullSafe(F.col("s"))
                     & (F.shiftright("draw", 63 - CELL_BITS) == F.col("cell")))
        .withColumn("words", F.sum("size").over(running))
        .groupBy("s").agg(F.max(F.when(fits, F.col("draw"))).alias("last_draw"),
                          (F.shiftleft(F.first("cell"), 63 - CELL_BITS) - 1).alias("cell_start"),
                          (F.first("left") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.lit(0))).alias("left"))
        .select("s", F.coalesce("last_draw", "cell_start").alias("cut"), "left"), "mix-cuts")
    top_up = (
        join_checked(sized, edge, F.col("source").eqNullSafe(F.col("s")) & (F.col("draw") > F.col("cut"))
                     & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left")))
        .groupBy(F.col("s").alias("t"))
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("left")), "draw"))["draw"].alias("top_up"))
    )
    return (targets.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
            .join(top_up, F.col("source").eqNullSafe(F.col("t")), "left")
            .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"),
                    F.coalesce("top_up", F.lit(-1)).alias("top_up")))


def copies_taken(draw: Column, plan: str = "") -> Column:
    """How often the mix takes a document, from its draw and the plan of its source."""
    partial = (draw <= F.col(plan + "cut")) | (draw == F.col(plan + "top_up"))
    return F.col(plan + "whole") + partial.cast("int")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights=WEIGHTS, share: float = SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per document: id, size in words, source_size, target, taken and copies.

    ``taken`` counts the words the mix takes of the document, repeats included.
    Documents without a source form one source, null texts have size 0, and
    rows that repeat an id are taken alike. A source without words has target
    0. Reruns with the same seed agree; an empty table gives no rows.
    """
    sized = cut_lineage(docs.select(F.col(id_col), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"),
                                    draw(id_col, seed).alias("draw")), "mix-sizes")
    plan = mix_plan(sized, weights, share, max_epochs).withColumnRenamed("source", "s")
    return (join_checked(sized, plan, F.col("source").eqNullSafe(F.col("s")), materialize=True)
            .withColumn("copies", copies_taken(F.col("draw")))
            .select(id_col, "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def sample_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", weights=WEIGHTS, share: float = SHARE,
               max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    The plan of a source and the document's draw decide, so texts aren't shuffled.
    """
    sized = cut_lineage(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                                    draw(id_col, seed).alias("draw")), "mix-sizes")
    plan = mix_plan(sized, weights, share, max_epochs).select(
        F.struct("whole", "cut", "top_up").alias("__plan"), F.col("source").alias("__source"))
    return (join_checked(docs, plan, F.col(source_col).eqNullSafe(F.col("__source")), materialize=True)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies_taken(draw(id_col, seed), "__plan."))))
            .select(*[docs[c] for c in docs.columns]))
