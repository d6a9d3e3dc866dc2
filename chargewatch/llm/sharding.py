"""Spread records over shards through a fixed set of virtual slots.

Every record hashes into one of a few thousand slots, and a small table maps
slots to shards.  The bytes of each slot decide the map: slots are dealt, the
largest first, to the shard that holds the least so far.  When the data or the
number of shards changes, :func:`rebalance` edits the map, moving as few slots
as it takes, and :func:`write_map` stores each edition under its own version.
Records are never compared with each other, and the map's size depends on the
number of slots alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(*columns: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record; null values count as values."""
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_totals(records: DataFrame, slot: str = "virtual_slot", size: str = "size") -> DataFrame:
    """Rows and bytes of each slot that has any."""
    return records.groupBy(slot).agg(F.sum(size).alias("slot_bytes"), F.count(F.lit(1)).alias("slot_rows"))


def _deal(free: Column, loads: Column) -> Column:
    """Deal slots in turn to the shard with the fewest bytes: an array of (slot, shard)."""
    empty = F.array().cast("array<struct<virtual_slot:int,shard:int>>")

    def step(state: Column, slot: Column) -> Column:
        shard = F.array_position(state["loads"], F.array_min(state["loads"])) - 1
        return F.struct(
            F.transform(
                state["loads"], lambda load, i: load + F.when(i == shard, slot["slot_bytes"]).otherwise(F.lit(0))
            ).alias("loads"),
            F.concat(
                state["dealt"],
                F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.cast("int").alias("shard"))),
            ).alias("dealt"),
        )

    return F.aggregate(free, F.struct(loads.alias("loads"), empty.alias("dealt")), step, lambda state: state["dealt"])


def rebalance(totals: DataFrame, shards: int, current: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """The slot-to-shard map ``virtual_slot, shard`` for these slot totals.

    Without ``current`` all slots are dealt anew.  With it, a slot stays where
    it is as long as its shard exists and the smaller slots there leave the shard
    within its even share; only the rest move.  Slots without data are mapped
    too, so later records find a shard.  ``totals`` may be empty.
    """
    spark = totals.sparkSession
    every = spark.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    # Each of these tables has at most one row per slot.
    sized = every.join(totals, "virtual_slot", "left").select(
        "virtual_slot", F.coalesce("slot_bytes", F.lit(0)).cast("long").alias("slot_bytes")
    )
    if current is None:
        sized = sized.withColumn("shard", F.lit(None).cast("int"))
    else:
        sized = sized.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        sized = sized.withColumn("shard", F.when(F.col("shard") < shards, F.col("shard")))
    in_shard = Window.partitionBy("shard").orderBy("slot_bytes", "virtual_slot")
    share = F.sum("slot_bytes").over(Window.partitionBy()) / shards
    within = (F.sum("slot_bytes").over(in_shard) <= share) | (F.col("slot_bytes") == 0)
    kept = F.col("shard").isNotNull() & within
    marked = sized.withColumn("kept", kept)
    moved = F.when(
        ~F.col("kept"), F.struct((-F.col("slot_bytes")).alias("order"), "virtual_slot", "slot_bytes")
    )
    held = F.when(F.col("kept"), F.struct("virtual_slot", "shard"))
    loads = [F.coalesce(F.sum(F.when(F.col("kept") & (F.col("shard") == s), F.col("slot_bytes"))), F.lit(0)) for s in range(shards)]
    state = marked.agg(
        F.sort_array(F.collect_list(moved)).alias("free"),
        F.collect_list(held).alias("held"),
        F.array(*loads).alias("loads"),
    )
    dealt = state.select(F.concat("held", _deal(F.col("free"), F.col("loads"))).alias("map"))
    return dealt.select(F.inline("map"))


def write_map(slot_map: DataFrame, root: str, version: int) -> None:
    """Store an edition of the map; an existing version is never replaced."""
    slot_map.coalesce(1).write.mode("error").parquet(f"{root}/version={version}")


def read_map(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{root}/version={version}")


def place(records: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position``, the record's place in its shard, gapless from 0.

    Records are numbered within their virtual slot and shifted by the records
    of the shard's earlier slots, so no task sorts a whole shard.
    """
    counts = slot_totals(records).join(F.broadcast(slot_map), "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(
        "virtual_slot", "shard", F.coalesce(F.sum("slot_rows").over(earlier), F.lit(0)).alias("slot_begin")
    )
    numbered = records.withColumn(
        "nth", F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    )
    # At most one row per slot.
    return (
        numbered.join(F.broadcast(begins), "virtual_slot")
        .withColumn("position", F.col("slot_begin") + F.col("nth"))
        .drop("nth", "slot_begin")
    )
