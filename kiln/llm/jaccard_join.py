"""Similarity join of texts by their word n-grams along chosen paths.

A text is the set of its five-word shingles. In every run, sets walk down a tree:
at each level a set chooses one of its tokens by a random order that all sets
share, and goes where the sets with the same choice go. Two sets choose alike
with a probability equal to their Jaccard similarity. Buckets that are small
enough are compared by brute force, the others are split again. Runs are
repeated until a pair at the threshold is found with the target probability.
Pairs that pass a comparison of sketches are then decided on the full sets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.corpus import body, pick_documents, read_corpus, saved
from kiln.llm.groups import connect, deal_units, roots, to_compare, units

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
LEVELS = 3
SMALL_BUCKET = 512
SETS_AT_ONCE = 256
#: Sketches that agree in less than the threshold minus this many deviations are no candidates.
DEVIATIONS = 4.0

WORD = re.compile(r"\w+")


def runs_for(threshold: float = THRESHOLD, levels: int = LEVELS, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has met in a lowest bucket with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** levels))


class WordHashes(dict):
    """A 64-bit hash for every word, worked out once."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word) - 2**63
        return value


class Shingler:
    """Turns texts into sorted sets of 64-bit shingle hashes."""

    def __init__(self, words: int = WORDS):
        self.words = words
        self.known = WordHashes()

    def __call__(self, text: str) -> np.ndarray:
        """The set of a text; one shingle if it has fewer words, none if it has no word."""
        found = WORD.findall(text.lower())
        if len(self.known) > 1_000_000:
            self.known.clear()
        hashes = np.fromiter(map(self.known.__getitem__, found), dtype=np.int64, count=len(found)).view(np.uint64)
        if not len(hashes):
            return hashes
        count = max(1, len(hashes) - self.words + 1)
        mixed = np.zeros(count, dtype=np.uint64)
        for i in range(min(self.words, len(hashes))):
            mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def choices(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The token a set chooses under each random order: its smallest hash."""
    low = np.full(len(seeds), np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(shingles), 4096):
        part = shingles[start:start + 4096]
        low = np.minimum(low, ((part[:, None] * seeds) >> np.uint64(32)).astype(np.uint32).min(axis=0))
    return low


def sketch_sets(docs: DataFrame, runs: int, levels: int) -> DataFrame:
    """One row per document with words: ``row``, ``doc_id``, ``set_key`` and ``choices``."""
    seeds = np.random.default_rng(7).integers(1, 2**63, runs * levels, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler(text.as_py()) for text in batch.column("text")]
            keys = [xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets]
            chosen = [choices(s, seeds).view(np.int32) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_sha256"), pa.array(keys, pa.string()),
                 pa.array(chosen, pa.list_(pa.int32()))], ["doc_id", "text_sha256", "set_key", "choices"])

    sketched = docs.select("doc_id", body("text").alias("text"), F.sha2(body("text"), 256).alias("text_sha256")).mapInArrow(
        sketch, "doc_id long, text_sha256 string, set_key string, choices array<int>")
    return saved(sketched.withColumn("row", F.monotonically_increasing_id()), "set-sketches")


def split_buckets(sets: DataFrame, runs: int, levels: int, small: int) -> DataFrame:
    """Buckets of sets that chose alike: ``bucket``, ``size`` and ``node``.

    Buckets of one set are dropped. A bucket is split as long as it holds more
    than ``small`` sets and levels are left.
    """
    paths = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.struct(*[
        F.xxhash64(run, F.slice("choices", run * levels + 1, level)).alias(f"p{level}")
        for level in range(1, levels + 1)]))
    pending = sets.select("node", F.explode(paths).alias("path")).select("node", "path.*")
    found = None
    for level in range(1, levels + 1):
        bucket = f"p{level}"
        sizes = pending.groupBy(bucket).agg(F.count("*").alias("size")).filter("size > 1")
        shared = saved(pending.join(sizes, bucket), "set-buckets")
        done = shared if level == levels else shared.filter(F.col("size") <= small)
        done = done.select(F.col(bucket).alias("bucket"), "size", "node")
        found = done if found is None else found.unionByName(done)
        pending = shared.filter(F.col("size") > small).drop("size")
        if pending.isEmpty():
            break
    return found


def candidate_links(buckets: DataFrame, sets: DataFrame, threshold: float, small: int) -> DataFrame:
    """Links between sets of a bucket whose sketches are alike enough, as few as connect them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            nodes, sides = unit["node"].to_numpy(), unit["side"].to_numpy()
            chosen = unit["choices"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
            alike = np.zeros((len(nodes), len(nodes)), dtype=np.int16)
            for column in chosen.T:
                alike += column[:, None] == column[None, :]
            count = chosen.shape[1]
            least = count * threshold - DEVIATIONS * math.sqrt(count * threshold * (1 - threshold))
            root = roots((alike >= least) & to_compare(sides))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[root])], ["a", "b"])

    rows = buckets.join(sets.select("node", "choices"), "node")
    dealt = deal_units(rows, "bucket", F.col("size"), "node", small)
    return dealt.select("unit", "side", "node", "choices").mapInArrow(compare, "a long, b long").filter("a != b")


def jaccard_links(shingles: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``threshold``, as a matrix."""
    sizes = np.array([len(s) for s in shingles])
    tokens, places = np.unique(np.concatenate(shingles), return_inverse=True)
    owners = np.repeat(np.arange(len(shingles)), sizes)
    often = np.bincount(places, minlength=len(tokens)) > 1  # others are in no intersection
    column = np.cumsum(often) - 1
    places, owners = column[places[often[places]]], owners[often[places]]
    common = np.zeros((len(shingles), len(shingles)), dtype=np.float32)
    order = np.argsort(places, kind="stable")
    places, owners = places[order], owners[order]
    for start in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(places, [start, start + 4096]))
        has = np.zeros((len(shingles), 4096), dtype=np.float32)
        has[owners[part], places[part] - start] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def verified_links(docs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """Decide the pairs within candidate classes on the full sets.

    ``members`` has ``doc_id``, ``text_sha256``, ``set_key``, ``node``, ``copies``,
    ``root`` and ``size`` of the class. Texts are fetched by ``doc_id``, or by
    their checksum where that is null. Returns per node and unit the ``links`` to documents
    with other sets, and a connected ``root``.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[np.ndarray]]]:
        shingler = Shingler()
        for unit in units(batches):
            rows, sets, seen = [], [], set()
            for i, (node, key, text) in enumerate(zip(*[unit[c].to_pylist() for c in ("node", "set_key", "text")])):
                found = shingler(text)
                # Of rows that repeat an id, only the text that was sketched counts, and once.
                if node not in seen and xxhash.xxh3_128_hexdigest(found.tobytes()) == key:
                    seen.add(node)
                    rows.append(i)
                    sets.append(found)
            yield unit.select(["node", "side", "copies"]).take(rows), sets

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, sets in shingle(batches):
            if len(sets) > 1:
                linked = jaccard_links(sets, threshold) & to_compare(unit["side"].to_numpy())
                nodes = unit["node"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ unit["copies"].to_numpy()),
                                                  pa.array(nodes[roots(linked)])], ["node", "links", "root"])

    columns = ["node", "copies", "set_key", "root", "size", "text"]
    named = members.join(docs.select("doc_id", body("text").alias("text")), "doc_id").select(columns)
    unnamed = docs.filter("doc_id IS NULL").select(
        F.sha2(body("text"), 256).alias("text_sha256"), body("text").alias("text")).dropDuplicates(["text_sha256"])
    texts = named.unionByName(members.filter("doc_id IS NULL").join(unnamed, "text_sha256").select(columns))
    dealt = deal_units(texts, "root", F.col("size"), "node", SETS_AT_ONCE)
    return saved(dealt.select("unit", "side", "node", "copies", "set_key", "text")
                 .mapInArrow(verify, "node long, links long, root long"), "set-links")


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                 levels: int = LEVELS, small: int = SMALL_BUCKET) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``text_sha256``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest doc_id that links lead to, its own
    included) and ``kept`` (one row of each class: that with the smallest doc_id).
    Words are runs of letters, digits and underscores, whatever their case. Rows
    with equal sets are linked without being compared. Texts without words, null
    ones too, link with nothing.
    """
    runs = runs_for(threshold, levels, recall)
    rows = sketch_sets(docs, runs, levels)
    sets = saved(rows.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"),
        F.min("text_sha256").alias("text_sha256"), F.min("choices").alias("choices")), "sets")
    candidates = connect(candidate_links(split_buckets(sets, runs, levels, small), sets, threshold, small))
    classes = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())
    sizes = classes.groupBy("root").agg(F.count("*").alias("size"))
    members = saved(classes.join(sizes, "root").join(sets.drop("choices"), "node"), "set-classes")
    links = verified_links(docs, members, threshold)

    final = connect(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = (sets.drop("choices").join(counts, "node", "left").join(final, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    placed = rows.drop("choices").join(nodes.select("set_key", "root", "copies", "links"), "set_key", "left")
    placed = placed.withColumn("root", F.coalesce("root", "row"))
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return placed.join(first, "root").select(
        "doc_id", "text_sha256", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def drop_similar(docs: DataFrame, **settings) -> DataFrame:
    """One document of each class of similar ones, all columns kept."""
    return pick_documents(docs, join_similar(docs, **settings).filter("kept"))


def join_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents, with the class and number of links of each."""
    return join_similar(read_corpus(spark, base_dir, "documents"))
