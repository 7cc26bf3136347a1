"""Near copies among embeddings, found in overlapping shards.

Every vector is dealt to the shards of its nearest cluster centres, and all pairs
within a shard are compared in double precision. The overlap of the shards is
chosen by vectors made at the searched distance from known ones, so it doesn't
depend on how many links the data hold. The recall is then audited against brute
force, and shards overlap more until it is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.corpus import read_corpus, saved
from kiln.llm.groups import connect, deal_units, roots, to_compare, units

RADIUS = 0.95
SHARD_VECTORS = 1000
MAX_SHARDS = 4096
CENTRE_SAMPLE = 20_000
UNIT_VECTORS = 2048
AUDITED = 1024
LEAST_RECALL = 0.98


class Shards(NamedTuple):
    """Shards of the vectors of one length, numbered from ``first``."""

    centre: np.ndarray
    overlap: int
    first: int


def unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of an Arrow list column as unit vectors in double precision."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = array.flatten().to_numpy().astype(np.float64).reshape(len(array), -1)
    vectors /= np.abs(vectors).max(axis=1, initial=1e-300, keepdims=True)  # squares can't overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def centres(nodes: DataFrame, total: int) -> np.ndarray:
    """Cluster centres, fitted on at most ``CENTRE_SAMPLE`` vectors."""
    rows = nodes.orderBy(F.xxhash64("node")).limit(CENTRE_SAMPLE).select("embedding").toArrow()
    sample = unit_vectors(rows["embedding"])
    count = min(MAX_SHARDS, len(sample), -(-total // SHARD_VECTORS))
    centre = sample[:count]
    for _ in range(8):
        nearest = np.argmax(sample @ centre.T, axis=1)
        sums = np.zeros_like(centre)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centre = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centre)
    return centre


def nearest_centres(vectors: np.ndarray, centre: np.ndarray, overlap: int) -> np.ndarray:
    """Numbers of the ``overlap`` nearest centres of each vector."""
    return np.argpartition(-(vectors @ centre.T), overlap - 1, axis=1)[:, :overlap]


def meeting_share(vectors: np.ndarray, centre: np.ndarray, overlap: int, radius: float) -> float:
    """How many of the vectors share a shard with a vector made at a cosine of ``radius`` to them."""
    aside = np.random.default_rng(3).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    partners = radius * vectors + np.sqrt(1 - radius ** 2) * aside
    shards = np.zeros((len(vectors), len(centre)), dtype=bool)
    np.put_along_axis(shards, nearest_centres(vectors, centre, overlap), True, axis=1)
    return np.take_along_axis(shards, nearest_centres(partners, centre, overlap), axis=1).any(axis=1).mean()


def wider(overlap: int, centre: np.ndarray) -> int:
    """The next larger overlap."""
    return min(len(centre), overlap + max(1, overlap // 4))


def least_overlap(vectors: np.ndarray, centre: np.ndarray, radius: float) -> int:
    """The overlap from which vectors in range share a shard often enough."""
    overlap = min(2, len(centre))
    while overlap < len(centre) and meeting_share(vectors, centre, overlap, radius) < LEAST_RECALL:
        overlap = wider(overlap, centre)
    return overlap


def shard_links(nodes: DataFrame, shards: dict[int, Shards], radius: float) -> DataFrame:
    """Links in range between ``nodes`` (``node``, ``copies``, ``embedding``) that share a shard.

    ``shards`` has those of every length of vectors. Returns per node and unit of work the ``links`` to rows with other vectors and
    a connected ``root``. A pair counts in the first of the shards it shares, and
    connects its nodes in all of them.
    """
    shared = nodes.sparkSession.sparkContext.broadcast(shards)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(2))
            for length in lengths.unique().to_pylist():
                part, (centre, overlap, first) = batch.filter(pc.equal(lengths, length)), shared.value[length]
                nearest = nearest_centres(unit_vectors(part.column(2)), centre, overlap) + first
                lists = pa.FixedSizeListArray.from_arrays(pa.array(nearest.ravel()), overlap).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["node", "copies", "embedding", "shards"])

    placed = saved(nodes.select("node", "copies", "embedding").mapInArrow(
        place, "node long, copies long, embedding array<float>, shards array<long>"), "vector-shards")
    members = placed.withColumn("shard", F.explode("shards"))
    sizes = members.groupBy("shard").agg(F.count("*").alias("size"))
    members = members.join(F.broadcast(sizes), "shard")  # one row per centre

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches):
            vectors = unit_vectors(unit["embedding"])
            linked = (vectors @ vectors.T >= radius) & to_compare(unit["side"].to_numpy())
            rows = np.flatnonzero(linked.any(axis=1))
            if not len(rows):
                continue
            linked, unit = linked[np.ix_(rows, rows)], unit.take(rows)
            shards = unit["shards"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            known, column = np.unique(shards, return_inverse=True)
            earlier = np.zeros((len(rows), len(known)), dtype=np.float32)
            np.put_along_axis(earlier, column.reshape(shards.shape), shards < unit["shard"][0].as_py(), axis=1)
            names, first = unit["node"].to_numpy(), linked & (earlier @ earlier.T == 0)
            yield pa.RecordBatch.from_arrays([
                pa.array(names), pa.array(first @ unit["copies"].to_numpy()), pa.array(names[roots(linked)])],
                ["node", "links", "root"])

    return saved(deal_units(members, "shard", F.col("size"), "node", UNIT_VECTORS)
                 .select("unit", "side", "node", "copies", "embedding", "shard", "shards")
                 .mapInArrow(compare, "node long, links long, root long").filter("links > 0 OR node != root"), "vector-links")


def audited(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Names and unit vectors of ``AUDITED`` random nodes."""
    rows = nodes.orderBy(F.xxhash64(F.lit(5), "node")).limit(AUDITED).select("node", "embedding").toArrow()
    return rows["node"].to_numpy(), unit_vectors(rows["embedding"])


def audit_recall(nodes: DataFrame, links: DataFrame, asked: tuple[np.ndarray, np.ndarray], radius: float) -> float:
    """Share of its true links, by brute force over all, that an asked vector with links has on average."""
    shared = nodes.sparkSession.sparkContext.broadcast(asked)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = shared.value
        total = np.zeros(len(names), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                near = (unit_vectors(batch.column(2)) @ queries.T >= radius) & (batch.column(0).to_numpy()[:, None] != names)
                total += batch.column(1).to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["node", "n"])

    true = nodes.select("node", "copies", "embedding").mapInArrow(count, "node long, n long").groupBy("node").agg(
        F.sum("n").alias("n")).filter("n > 0").collect()
    found = dict(links.filter(F.col("node").isin(asked[0].tolist())).groupBy("node").agg(F.sum("links")).collect())
    return float(np.mean([found.get(r["node"], 0) / r["n"] for r in true])) if true else 1.0


def search(nodes: DataFrame, radius: float) -> DataFrame:
    """Links between all ``nodes``, searched for each length of vectors with a high enough recall."""
    shards, asked, first = {}, {}, 0
    for length, total in nodes.groupBy(F.size("embedding")).count().collect():
        centre, overlap = np.zeros((1, length)), 1
        if total > SHARD_VECTORS:
            own = nodes.filter(F.size("embedding") == length)
            centre, asked[length] = centres(own, total), audited(own)
            overlap = least_overlap(asked[length][1], centre, radius)
        shards[length] = Shards(centre, overlap, first)
        first += len(centre)
    while True:
        links = shard_links(nodes, shards, radius)
        missed = [n for n in asked if shards[n].overlap < len(shards[n].centre) and audit_recall(
            nodes.filter(F.size("embedding") == n), links, asked[n], radius) < LEAST_RECALL]
        if not missed:
            return links
        for n in missed:
            shards[n] = shards[n]._replace(overlap=wider(shards[n].overlap, shards[n].centre))


def link_vectors(vectors: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Link vectors of equal length whose cosine is at least ``radius``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    vec_id that links lead to, its own included) and ``kept``. Vectors that are
    null, empty, zero or hold null or non-finite numbers link with nothing. Equal
    vectors are linked without being searched.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = saved(vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"),
                                F.monotonically_increasing_id().alias("row")), "vectors")
    nodes = saved(rows.filter(usable).groupBy("embedding").agg(
        F.min("row").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    links = search(nodes, radius)
    classes = connect(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(counts, "node", "left").join(classes, "node", "left").select(
        "embedding", "copies", "links", F.coalesce("root", "node").alias("root"))
    placed = rows.withColumn("key", F.when(usable, F.col("embedding"))).drop("embedding").join(
        known.withColumnRenamed("embedding", "key"), "key", "left").withColumn("root", F.coalesce("root", "row"))
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("vec_id").isNull(), "vec_id", "row")).alias("first"))
    return placed.join(first, "root").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.col("first.vec_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def link_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all embeddings, with the class and number of links of each."""
    return link_vectors(read_corpus(spark, base_dir, "embeddings"))
