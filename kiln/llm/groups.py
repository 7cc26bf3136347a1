"""Groups too large for one task, and classes of linked rows.

Work on pairs inside a group is dealt out in blocks: members of a group get one
of ``ceil(size / block)`` blocks by hash, and every pair of blocks is a unit of
its own. Each pair of members meets in exactly one unit, no unit holds more than
about two blocks, and small groups are a single unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.llm.corpus import saved


def deal_units(members: DataFrame, group: str, size: Column, member: str, block: int) -> DataFrame:
    """Add ``unit`` and ``side`` to members, once for each unit a member takes part in.

    Rows arrive sorted by ``unit`` within partitions. Members of one unit are to
    be compared if their sides differ, or if ``side`` is 0 for both; side 0 is
    only given where a unit is a block compared with itself.
    """
    own = F.pmod(F.xxhash64(F.lit(1), F.col(member)), F.col("unit_blocks"))
    other = F.col("unit_other")
    dealt = (members.withColumn("unit_blocks", F.ceil(size / block).cast("long"))
             .withColumn("unit_own", own)
             .withColumn("unit_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("unit_blocks") - 1))))
    side = F.when(F.col("unit_own") == other, 0).when(F.col("unit_own") < other, 1).otherwise(2)
    return (dealt.withColumn("unit", F.xxhash64(group, F.least("unit_own", other), F.greatest("unit_own", other)))
            .withColumn("side", side).drop("unit_blocks", "unit_own", "unit_other")
            .repartition("unit").sortWithinPartitions("unit"))


def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into one table per ``unit``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index("unit")).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = keys[a]
    if held:
        yield pa.Table.from_batches(held)


def to_compare(sides: np.ndarray) -> np.ndarray:
    """Which members of a unit are to be compared, as a matrix."""
    matrix = (sides[:, None] != sides[None, :]) | (sides == 0)[:, None]
    np.fill_diagonal(matrix, False)
    return matrix


def roots(linked: np.ndarray) -> np.ndarray:
    """For each member of a symmetric link matrix, the first member it is connected with."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def connect(links: DataFrame) -> DataFrame:
    """Connected classes of undirected ``links`` (longs ``a`` and ``b``).

    Returns ``node`` and ``root``, the smallest node of its class, for every node
    other than the roots. Every round hangs neighbours on their smallest common
    neighbour, first the larger ones and then the smaller ones, until only stars
    are left; the number of rounds grows with the logarithm of the longest chain.
    """
    def low_neighbour(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    stars = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a > b").distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = low_neighbour(both).withColumn("low", F.least("a", "low"))
        larger = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        ends = stars.join(low, "a").select("a", F.col("low").alias("b"))
        joined = larger.unionByName(ends).filter("a > b").distinct()
        again = joined.join(low_neighbour(joined), "a")
        stars = saved(again.select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").filter("a > b").distinct(), "links")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
