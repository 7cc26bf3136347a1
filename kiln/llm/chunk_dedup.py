"""Exact deduplication by content-defined chunk recipes.

Every text is cut where its own content says so: at the first sentence end or
line break after ``MIN_CHUNK`` characters, or after ``MAX_CHUNK`` characters
without one. Equal passages in different documents therefore give equal chunks.
Each distinct chunk crosses the network once, to check that its short
identifier stands for one text only. From then on documents are compared by
their ordered lists of identifiers, their recipes, and long texts stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.corpus import body, pick_documents, read_corpus, saved

MIN_CHUNK = 512
MAX_CHUNK = 4096
CHUNK = rf"(?s).{{{MIN_CHUNK - 1},{MAX_CHUNK - 1}}}?[.!?\n]|.{{1,{MAX_CHUNK}}}"

#: Identifiers of a chunk, tried in this order until one is free of clashes.
IDENTIFIERS = (lambda chunk: F.xxhash64(chunk), lambda chunk: F.sha2(chunk, 256))

EXACT_DEDUP_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS body FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""


def chunks(text: Column | str) -> Column:
    """The content-defined chunks of a text, in order; none for an empty or null text."""
    return F.regexp_extract_all(body(text), F.lit(CHUNK), F.lit(0))


def has_clash(docs: DataFrame, identify) -> bool:
    """Whether two different chunks of the corpus share an identifier."""
    distinct = (docs.select(F.explode(chunks("text")).alias("chunk"))
                .select(identify(F.col("chunk")).alias("name"), "chunk").distinct())
    return not distinct.groupBy("name").count().filter("count > 1").isEmpty()


def recipes(docs: DataFrame, identifiers=IDENTIFIERS) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``recipe`` and ``text_sha256``.

    ``recipe`` is the ordered list of verified chunk identifiers; two documents
    have the same recipe exactly when their texts are equal.
    """
    docs = docs.select("doc_id", "text")
    for identify in identifiers:
        if not has_clash(docs, identify):
            return saved(docs.select(
                F.monotonically_increasing_id().alias("row"), "doc_id",
                F.transform(chunks("text"), identify).alias("recipe"),
                F.sha2(body("text"), 256).alias("text_sha256")), "chunk-recipes")
    raise ValueError("every kind of chunk identifier stands for more than one text")


def mark_copies(docs: DataFrame, identifiers=IDENTIFIERS) -> DataFrame:
    """Decide for every document whether it stays or repeats another text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest doc_id of the
    equal texts), ``group_size``, ``kept`` and ``text_sha256``. A null text
    equals an empty one. If rows repeat the largest doc_id with the same text,
    one of them stays. A null doc_id counts as smaller than any other. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = recipes(docs, identifiers)
    groups = rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                        F.count("*").alias("group_size"))
    return rows.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each text, all columns kept."""
    return pick_documents(docs, mark_copies(docs).filter("kept"))


def exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies among all documents: which row of each group of equal texts stays."""
    return mark_copies(read_corpus(spark, base_dir, "documents"))
