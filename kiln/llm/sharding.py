"""Sharding through fixed virtual slots.

Records are hashed into a fixed number of slots. Shards are made of whole
slots, so only the small slot-to-shard map knows about shards. The map is stored
in numbered versions; rebalancing writes a new version that moves as few slots
as it needs to make the shards' bytes nearly equal again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.corpus import body, read_corpus, saved
from kiln.session import job_dir
from kiln.sources.writers import list_versions, read_latest, write_version

SLOTS = 8192
ROW_BYTES = 16


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    """Virtual slot of a record; records with equal keys share a slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, empty ones too, from ``slot`` and ``size`` of ``records``."""
    used = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(used, "slot", "left").fillna(0, ["bytes", "rows"])


def plan_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Map every slot to a shard so that the shards' bytes are nearly equal.

    Slots stay in the shard that ``current`` (columns ``slot``, ``shard``) gives
    them as long as that shard is not above its fair share, largest slots first.
    The others go, from the largest to the smallest, each to the shard with the
    fewest bytes so far. The work is one row per slot, whatever the data's size.
    """
    if current is None:
        placed = sizes.withColumn("shard", F.lit(None).cast("int"))
    else:
        placed = sizes.join(current.select("slot", "shard"), "slot", "left")
    everything = Window.partitionBy(F.lit(0))
    in_shard = Window.partitionBy("shard").orderBy(F.desc("bytes"), "slot")
    stays = (F.col("shard") < shards) & (
        F.sum("bytes").over(in_shard) <= F.sum("bytes").over(everything) / shards)
    slots = placed.withColumn("old", F.when(stays, F.col("shard")))

    # Shards are numbered in an array of byte counts; the fold adds one slot at a time.
    start = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.aggregate(
        F.col("kept"), F.lit(0).cast("long"),
        lambda total, s: total + F.when(s["old"] == shard, s["bytes"]).otherwise(0)))

    def place(state, s):
        target = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == target, load + s["bytes"])
                        .otherwise(load)).alias("loads"),
            F.concat(state["shards"], F.array(target)).alias("shards"))

    by_size = F.array_sort(
        F.collect_list(F.when(F.col("old").isNull(), F.struct(
            (-F.col("bytes")).alias("order"), "slot", "bytes", "rows"))))
    both = slots.agg(by_size.alias("loose"),
                     F.collect_list(F.when(F.col("old").isNotNull(), F.struct(
                         "old", "slot", "bytes", "rows"))).alias("kept"))
    folded = both.select("kept", "loose", F.aggregate(
        "loose", F.struct(start.alias("loads"), F.array().cast("array<int>").alias("shards")),
        place, lambda state: state["shards"]).alias("shards"))
    moved = folded.select(F.explode(F.arrays_zip("loose", "shards")).alias("s")).select(
        "s.loose.slot", F.col("s.shards").alias("shard"), "s.loose.bytes", "s.loose.rows")
    kept = folded.select(F.explode("kept").alias("s")).select(
        "s.slot", F.col("s.old").alias("shard"), "s.bytes", "s.rows")
    return moved.unionByName(kept)


def rebalance(sizes: DataFrame, shards: int, root: str) -> DataFrame:
    """Store the next version of the slot map under ``root`` and return it.

    The first call writes version 1; later calls start from the latest version
    and edit it for the present sizes and shard count.
    """
    spark = sizes.sparkSession
    current = read_latest(spark, root) if list_versions(spark, root) else None
    write_version(plan_map(sizes, shards, current).coalesce(1), root)
    return read_latest(spark, root)


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give each record its ``shard`` and its gapless ``place`` in that shard from 0.

    Places follow slot order; they need a sort only within each slot. The map is
    broadcast: it has one row per slot.
    """
    ahead = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("slot", "shard", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("start"))
    within = Window.partitionBy("slot").orderBy(*[c for c in records.columns if c != "slot"])
    return (records.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), "slot")
            .withColumn("place", F.col("place") + F.col("start")).drop("start"))


def shard_documents(docs: DataFrame, shards: int = 40, root: str | None = None) -> DataFrame:
    """Spread documents over shards of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16; a null text has none),
    ``text_crc32``, ``slot``, ``shard`` and ``place``. Rows with equal ids,
    null ids included, share a slot. ``root`` is the folder of the slot map's
    versions; a new one is made if it is left out. An empty table gives an
    empty result; other columns are ignored.
    """
    records = saved(docs.select(
        "doc_id", (F.octet_length(body("text")) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body("text")).alias("text_crc32"), slot_of("doc_id").alias("slot")), "shard-records")
    slot_map = rebalance(slot_sizes(records), shards, root or job_dir(docs.sparkSession, "slot-map"))
    return assign(records, slot_map)


def shard_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards; ``slot`` is the document's place in its shard."""
    return shard_documents(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"))
