"""Sharding by virtual slots.

Records are hashed into a fixed number of slots, far more than there are shards. The bytes and
rows of each slot are added up, and a small map says which shard holds which slot. Rebalancing
edits the map, moving as few slots as it can, and stores it as a new version; records never
change their slot.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.tables import read_table, stored
from salesmart.session import run_folder

VIRTUAL_SLOTS = 8192
SHARDS = 24
# Bytes a record takes besides its text.
OVERHEAD = 8
MAP = "virtual int, rows long, bytes long, shard int, start long"


def records(docs: DataFrame, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual slot of each row; a null text has no bytes."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.col("doc_id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(slots)).cast("int").alias("virtual"))


def _with_starts(slots: pd.DataFrame) -> pd.DataFrame:
    """Where each slot's rows begin within their shard."""
    slots = slots.sort_values(["shard", "virtual"], ignore_index=True)
    slots["start"] = slots.groupby("shard")["rows"].cumsum() - slots["rows"]
    return slots


def assign(slots: pd.DataFrame, shards: int) -> pd.DataFrame:
    """First map: each slot, largest first, goes to the shard with the fewest bytes so far."""
    slots = slots.sort_values(["bytes", "virtual"], ascending=[False, True], ignore_index=True)
    heap, placed = [(0, shard) for shard in range(shards)], []
    for size in slots["bytes"]:
        held, shard = heapq.heappop(heap)
        placed.append(shard)
        heapq.heappush(heap, (held + int(size), shard))
    return _with_starts(slots.assign(shard=pd.Series(placed, dtype="int32")))


def rebalance(slots: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Map for another number of shards: slots leave only shards that are full or gone.

    Shards above their even share give slots away, smallest first, until they meet it; the
    slots of shards that no longer exist move too. All others stay where they are.
    """
    slots = slots.sort_values(["bytes", "virtual"], ignore_index=True)
    share = slots["bytes"].sum() / shards
    held = slots.groupby("shard")["bytes"].sum().reindex(range(shards), fill_value=0).to_dict()
    moving, shard_of = [], slots["shard"].tolist()
    for i, (size, shard) in enumerate(zip(slots["bytes"], slots["shard"], strict=True)):
        if shard >= shards:
            moving.append(i)
        elif held[shard] - size >= share:
            held[shard] -= size
            moving.append(i)
    heap = [(size, shard) for shard, size in held.items()]
    heapq.heapify(heap)
    for i in reversed(moving):
        size, shard = heapq.heappop(heap)
        shard_of[i] = shard
        heapq.heappush(heap, (size + int(slots["bytes"][i]), shard))
    return _with_starts(slots.assign(shard=pd.Series(shard_of, dtype="int32")))


def slot_sizes(rows: DataFrame) -> pd.DataFrame:
    """Rows and bytes per virtual slot: a list as long as there are slots."""
    return rows.groupBy("virtual").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).toPandas()


def store_map(spark: SparkSession, folder: str, slots: pd.DataFrame, version: int) -> DataFrame:
    """Write ``slots`` as one version of the map under ``folder`` and return it."""
    path = f"{folder}/version={version}"
    rows = slots[["virtual", "rows", "bytes", "shard", "start"]]
    spark.createDataFrame(rows, MAP).coalesce(1).write.parquet(path)
    return spark.read.schema(MAP).parquet(path)


def place(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` with their shard and their place in it, numbered from 0 without gaps.

    Numbering runs within virtual slots and adds the slot's start, so no task sees a whole shard.
    """
    within = Window.partitionBy("virtual").orderBy("doc_id", "text_crc32", "size")
    # The map has one row per virtual slot, however many records there are.
    placed = rows.join(F.broadcast(slots.select("virtual", "shard", "start")), "virtual")
    return placed.withColumn("slot", F.col("start") + F.row_number().over(within) - 1)


def last_map(spark: SparkSession, folder: str) -> tuple[int, pd.DataFrame]:
    """Number and rows of the newest version of the map under ``folder``."""
    maps = spark.read.schema(f"{MAP}, version int").parquet(folder)
    version = maps.agg(F.max("version")).first()[0]
    return version, maps.filter(F.col("version") == version).drop("version").toPandas()


def _dealt(rows: DataFrame, slots: DataFrame) -> DataFrame:
    return place(rows, slots).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                     F.lit(None).cast("int").alias("grown_shard"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = VIRTUAL_SLOTS, maps: str | None = None) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes, and store the map as version 1 under ``maps``.

    Returns doc_id, size, text_crc32, law, shard, slot (the place in the shard) and grown_shard,
    which is null: under this law the sizes decide, not the id.
    """
    rows = stored(records(docs, slots), "shard-records")
    folder = maps or run_folder(docs.sparkSession, "shard-map")
    return _dealt(rows, store_map(docs.sparkSession, folder, assign(slot_sizes(rows), shards), 1))


def reshard_documents(docs: DataFrame, maps: str, shards: int = SHARDS, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Deal documents by the last map under ``maps``, edited for ``shards`` and for today's sizes.

    The edited map becomes the next version; earlier ones stay readable. ``slots`` must be the number
    the first map was made with. Slots without rows so far are dealt like those of a shard that is gone.
    """
    spark = docs.sparkSession
    rows = stored(records(docs, slots), "shard-records")
    version, last = last_map(spark, maps)
    sizes = slot_sizes(rows).merge(last[["virtual", "shard"]], "left", "virtual")
    sizes["shard"] = sizes["shard"].fillna(shards).astype("int32")
    return _dealt(rows, store_map(spark, maps, rebalance(sizes, shards), version + 1))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder dealt into 24 shards."""
    return shard_documents(read_table(spark, folder, "documents"))
