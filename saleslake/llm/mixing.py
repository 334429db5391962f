"""Mixing sources to target weights by Pareto order sampling.

A source's target is first planned over the sizes of its texts, from the longest to
the shortest: whole copies that every text of a size class gets, and how many of the
class get one more, which is their inclusion probability.  All documents of a source
are then ranked by their random odds divided by these inclusion odds, and the planned
number of them is taken.  What the words taken still lack or exceed is made up with
texts that fit.  The ranking needs no sort: counts per slice of it find the slice where
the cut lies, and only that slice is ordered.  The outcome is one small row per source,
from which each document's copies follow without moving any text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleslake.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SLICES = 65_536


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _chance(seed: int, doc_id: Column) -> Column:
    """A number between 0 and 1 that depends on the document's id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)


def _size_class(size: Column) -> Column:
    """Texts of one class differ in size by less than a factor of two; texts without words are class -1."""
    return F.when(size > 0, F.floor(F.log2(size))).otherwise(-1).cast("int")


def _rank(chance: Column, share: Column) -> Column:
    """Random odds divided by inclusion odds, as a number r / (1 + r) between 0 and 1."""
    share = F.greatest(share, F.lit(1e-9))
    return chance * (1 - share) / (chance * (1 - share) + (1 - chance) * share)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source: its ``source_size`` and ``target`` in words.

    ``sizes`` has ``source`` and ``size``.  Sources in the order of their names, null
    last, get the weights in turn and share the words of all sources.  No target
    exceeds ``most_copies`` times its source; what is left over goes to the others by
    weight.  The windows order one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    # With the sources that reach their cap first in front, the level per unit of
    # weight rises as long as sources are capped and falls afterwards.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most_copies)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")).alias("target"))
    )


def _cuts(ranked: DataFrame, quotas: DataFrame, keys: list[str]) -> DataFrame:
    """Per group the ``cut``, the rank of its last document taken, if it takes ``quota`` of them in the order of ``rank``.

    Counts per slice of the ranking find the slice that holds the cut; only that slice is ordered.
    """
    sliced = ranked.withColumn("slice", F.floor(F.col("rank") * SLICES))
    crossing = (
        sliced.groupBy(*keys, "slice").count()
        .withColumn("reached", F.sum("count").over(Window.partitionBy(*keys).orderBy("slice")))
        .join(quotas, keys)
        .where("reached - count < quota and reached >= quota")
        .select(*keys, "slice", (F.col("quota") - F.col("reached") + F.col("count")).alias("last"))
    )
    return (
        sliced.join(crossing, [*keys, "slice"])
        .withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("rank"))).where("place = last")
        .select(*keys, F.col("rank").alias("cut"))
    )


def _planned_copies(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """Per source, ``classes``: how many copies its texts of each size class get together.

    Classes are planned from the longest texts to the shortest.  What a class cannot
    give exactly, since its texts are taken whole, is left to the next one, so short
    texts make up for long ones.
    """

    def plan(so_far: Column, c: Column) -> Column:
        want = F.col("ratio") * c["words"] + so_far["missing"]
        copies = F.round(F.when(c["words"] > 0, want / c["words"]).otherwise(F.col("ratio")) * c["texts"])
        copies = F.greatest(F.lit(0.0), F.least(copies, most_copies * c["texts"].cast("double")))
        done = F.struct(c["class"].alias("class"), c["texts"].alias("texts"), copies.cast("long").alias("copies"))
        return F.struct((want - copies * c["words"] / c["texts"]).alias("missing"), F.array_append(so_far["done"], done).alias("done"))

    nothing = F.struct(F.lit(0.0).alias("missing"), F.array().cast("array<struct<class:int,texts:bigint,copies:bigint>>").alias("done"))
    return (
        sizes.groupBy("source", _size_class(F.col("size")).alias("class")).agg(F.count("*").alias("texts"), F.sum("size").alias("words"))
        .groupBy("source").agg(F.sort_array(F.collect_list(F.struct("class", "texts", "words")), asc=False).alias("found"))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .select("source", "number", "source_size", "target", F.aggregate("found", nothing, plan, lambda x: x["done"]).alias("classes"))
    )


def _corrections(ranked: DataFrame, most_copies: int) -> DataFrame:
    """Texts to take more or fewer of, per source and size, so that a source's words meet its target.

    The plan knows the mean size of a class, and the ranking draws from all classes
    of a source at once, so the words taken differ a little from the target.  From the
    longest texts that fit into the difference to the shortest, as many are added or
    left out as fit.  Returns ``number``, ``size`` and the new ``quota``.
    """
    by_size = ranked.groupBy("number", "size").agg(
        F.first("target").alias("target"), F.first("whole").alias("whole"),
        F.count("*").alias("texts"), F.count_if("taken").alias("taken"),
    )
    words = F.col("size") * (F.col("whole") * F.col("texts") + F.col("taken"))
    gap = F.round(F.col("target") - F.sum(words).over(Window.partitionBy("number"))).cast("long")
    free = F.when(F.col("gap") < 0, F.col("taken")).when(F.col("whole") < most_copies, F.col("texts") - F.col("taken")).otherwise(0)

    def fit(so_far: Column, x: Column) -> Column:
        change = F.least(F.floor(F.abs(so_far["gap"]) / x["size"]), x["free"]) * F.signum(so_far["gap"]).cast("long")
        more = F.struct(x["size"].alias("size"), (x["taken"] + change).alias("quota"))
        return F.struct(
            (so_far["gap"] - change * x["size"]).alias("gap"),
            F.when(change != 0, F.array_append(so_far["done"], more)).otherwise(so_far["done"]).alias("done"),
        )

    nothing = F.struct(F.col("gap").alias("gap"), F.array().cast("array<struct<size:bigint,quota:bigint>>").alias("done"))
    return (
        by_size.withColumn("gap", gap).withColumn("free", free).where("size > 0 and size <= abs(gap) and free > 0")
        .groupBy("number", "gap").agg(F.sort_array(F.collect_list(F.struct("size", "free", "taken")), asc=False).alias("found"))
        .select("number", F.inline(F.aggregate("found", nothing, fit, lambda x: x["done"])))
    )


def source_cuts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Per source what decides on its documents.

    ``classes``: per size class the ``whole`` copies that every text gets and the ``share``
    of texts, their inclusion probability, that get one more; ``cut``: highest rank that
    gets one more; ``size_cuts``: for texts of a few sizes, the highest random number
    that does, instead of the rank.  Documents of equal rank (rows that repeat an id)
    are taken or left together.
    """
    sizes = stage(
        docs.select(F.col("source"), _size(F.col("text")).alias("size"), _chance(seed, F.col("doc_id")).alias("chance")), "sizes"
    )
    numbered = source_targets(sizes, weights, most_copies).withColumn("number", F.monotonically_increasing_id())
    whole = F.floor(F.col("copies") / F.col("texts"))
    planned = stage(_planned_copies(sizes, stage(numbered, "targets"), most_copies), "planned")
    classes = planned.select(F.col("source").alias("name"), "number", "target", F.inline("classes")).select(
        "name", "number", "target", "class", whole.alias("whole"), (F.col("copies") - whole * F.col("texts")).alias("extra"), "texts"
    ).withColumn("share", F.col("extra") / F.col("texts"))
    ranked = sizes.join(
        classes, F.col("source").eqNullSafe(F.col("name")) & (_size_class(F.col("size")) == F.col("class"))
    ).select("number", "size", "chance", "target", "whole", _rank(F.col("chance"), F.col("share")).alias("rank"))
    quotas = classes.groupBy("number").agg(F.sum("extra").alias("quota"))
    cuts = stage(_cuts(ranked.select("number", "rank"), quotas, ["number"]), "cuts")
    with_cuts = ranked.join(cuts, "number", "left").withColumn("taken", F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False)))
    corrections = stage(_corrections(with_cuts, most_copies), "corrections")
    by_chance = ranked.join(corrections, ["number", "size"]).select("number", "size", F.col("chance").alias("rank"))
    size_cuts = (
        corrections.join(_cuts(by_chance, corrections, ["number", "size"]), ["number", "size"], "left")
        .groupBy("number").agg(F.map_from_entries(F.collect_list(F.struct("size", F.coalesce("cut", F.lit(-1.0))))).alias("size_cuts"))
    )
    shares = classes.groupBy("number").agg(
        F.map_from_entries(F.collect_list(F.struct("class", F.struct("whole", "share")))).alias("shares")
    )
    decided = planned.drop("classes").join(shares, "number").join(cuts, "number", "left").join(size_cuts, "number", "left")
    return stage(
        decided.select("source", "source_size", "target", F.col("shares").alias("classes"), F.coalesce("cut", F.lit(-1.0)).alias("cut"), "size_cuts"),
        "source_cuts",
    )


def _with_copies(docs: DataFrame, cuts: DataFrame, seed: int) -> tuple[DataFrame, Column]:
    size, chance = _size(docs["text"]), _chance(seed, docs["doc_id"])
    own = F.try_element_at(cuts["classes"], _size_class(size))
    size_cut = F.try_element_at(cuts["size_cuts"], size)
    one_more = F.coalesce(chance <= size_cut, _rank(chance, own["share"]) <= cuts["cut"])
    return docs.join(cuts, docs["source"].eqNullSafe(cuts["source"]), "left"), own["whole"] + one_more.cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; a null source is a source, a null
    text has no words.  The same documents and seed give the same mix.
    """
    joined, copies = _with_copies(docs, source_cuts(docs, weights, most_copies, seed), seed)
    copy = "_" * (max(map(len, docs.columns)) + 1)  # longer than every column, so none has this name
    # Copies are a column before they are exploded: a generator would count the words anew for each use of the size.
    counted = joined.select(*[docs[c] for c in docs.columns], copies.cast("int").alias(copy))
    return counted.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(copy)))).drop(copy)


def mixing_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Per document: its ``size`` in words, its source's size and target, and the words ``taken`` of it."""
    cuts = source_cuts(docs, weights, most_copies, seed)
    joined, copies = _with_copies(docs, cuts, seed)
    size = _size(docs["text"])
    return joined.select(
        docs["doc_id"], docs["source"], size.alias("size"), cuts["source_size"], cuts["target"], (size * copies).alias("taken")
    )


def documents_mixing_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing_plan(spark.read.parquet(f"{tables_dir}/documents.parquet"))
