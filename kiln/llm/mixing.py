"""Mixing sources to target weights by systematic sampling.

Within a source every document is expected ``target / source size`` times.
These expectations are summed in a fixed order, one offset is added for the
whole source, and a document is emitted once for every integer that the sum
crosses on it. Documents are ordered by size, so each stretch of the order
stands for all the others of its kind and the words taken stay near the target.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.corpus import body, read_corpus, saved

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
OFFSETS = 32
SALTS = 256


def word_count(text: Column | str) -> Column:
    """Number of maximal runs of characters other than ASCII white space."""
    return F.regexp_count(body(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = TOTAL_SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share ``share`` times all sizes. No target exceeds ``most`` times its
    source's size; what is cut there goes to the others by weight, until none
    is above. Sorted by size per weight, the sources that are cut come first,
    so one pass of running sums finds the level that the rest reaches.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(order) - 1) % len(weights) + 1)
    table = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    tight = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # The first source whose cap is above the level sets it for all that follow.
    free = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level"))
    return (table.withColumn("level", level)
            .withColumn("level", F.max(free).over(everything))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .drop("weight", "cap", "level"))


def _grouped(rows: DataFrame) -> DataFrame:
    """Add the size class ``kind`` and the hash ``salt`` that a source is ordered by."""
    return (rows.withColumn("kind", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
            .withColumn("salt", F.pmod(F.xxhash64("doc_id", "size"), F.lit(SALTS)).cast("int")))


def _copies(offset: Column) -> Column:
    """Integers that the summed expectation crosses on position ``n`` of a source."""
    return (F.floor(F.col("n") * F.col("rate") + offset)
            - F.floor((F.col("n") - 1) * F.col("rate") + offset)).cast("long")


def _placed(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Add each row's position ``n`` in its source, and the source's figures."""
    within = Window.partitionBy("source", "kind", "salt").orderBy("size", "doc_id")
    ranked = _grouped(rows).withColumn("nth", F.row_number().over(within))
    same = (ranked["source"].eqNullSafe(starts["source"]) & (ranked["kind"] == starts["kind"])
            & (ranked["salt"] == starts["salt"]))
    return ranked.join(starts, same).select(
        *[ranked[c] for c in rows.columns], "source_size", "target", "rate",
        (F.col("start") + F.col("nth")).alias("n"))


def take_copies(rows: DataFrame, sizes: DataFrame, seed: int = 0, **rules) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``rows``.

    Both frames have ``doc_id``, ``source`` and ``size`` of the same documents;
    ``rows`` may carry more, such as the documents themselves. The order within a
    source is size class, hash of the id, size, id. Counts per class and hash give
    every group of documents its first position, so no task sorts a whole source.
    Of a fixed set of offsets, each source uses the one that brings its words
    closest to the target; the same input gives the same mix. Rows that agree in
    source, size and id are interchangeable.
    """
    groups = saved(_grouped(sizes).groupBy("source", "kind", "salt").agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")), "mix-groups")
    sources = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")), **rules)
    ahead = Window.partitionBy("source").orderBy("kind", "salt").rowsBetween(Window.unboundedPreceding, -1)
    begun = groups.withColumn("start", F.coalesce(F.sum("rows").over(ahead), F.lit(0)))
    starts = saved(begun.join(sources, begun["source"].eqNullSafe(sources["source"])).select(
        begun["source"], "kind", "salt", "start", "source_size", "target",
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")), "mix-starts")

    draw = random.Random(seed)
    offsets = [draw.random() for _ in range(OFFSETS)]
    tried = _placed(sizes, starts).groupBy("source").agg(F.max("target").alias("target"), *[
        F.sum(_copies(F.lit(u)) * F.col("size")).alias(f"w{i}") for i, u in enumerate(offsets)])
    best = saved(tried.select(F.col("source").alias("of"), F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"w{i}") - F.col("target")).alias("miss"), F.lit(u).alias("offset"))
        for i, u in enumerate(offsets)]))["offset"].alias("offset")), "mix-offsets")
    placed = _placed(rows, starts)
    return placed.join(best, placed["source"].eqNullSafe(best["of"])).select(
        *[placed[c] for c in rows.columns], "source_size", "target", _copies(F.col("offset")).alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document."""
    return saved(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")


def mix_documents(docs: DataFrame, **rules) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, all columns kept.

    Null texts have no words; a null source is a source of its own; an empty
    table gives an empty mix.
    """
    rows = docs.select("doc_id", "source", word_count("text").alias("size"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    return (take_copies(rows, document_sizes(docs), **rules).filter("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes."""
    sizes = document_sizes(read_corpus(spark, base_dir, "documents"))
    return take_copies(sizes, sizes).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
