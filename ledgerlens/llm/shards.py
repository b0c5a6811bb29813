"""Sharding through a fixed number of virtual slots.

Every record hashes into one of ``slots`` slots, which never change. A small
table maps slots to shards; it is kept in numbered versions. Rebalancing edits
the map, so only the records of the slots that it moves change shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192
RECORD_BYTES = 16  # what a record takes beside its text


def record_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def slot_of(*key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot in use: at most one entry per slot reaches the caller."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*"))
    return {slot: (size, rows) for slot, size, rows in sums.collect()}


def assigned(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: slots by falling size, each to the shard with the fewest bytes."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes[slot], shard))
    return placed


def rebalanced(placed: dict[int, int], sizes: dict[int, int], shards: int, slack: float = 0.01) -> dict[int, int]:
    """An edited map for new slot sizes or another number of shards.

    Slots of shards that no longer exist go to the emptiest shards. After that the
    fullest shard gives slots to the emptiest one until they are within ``slack``
    of the mean, or no slot fits between them; all other slots stay.
    """
    placed = {slot: placed.get(slot, -1) for slot in sizes}
    loads = [0] * shards
    owned: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in placed.items():
        if 0 <= shard < shards:
            loads[shard] += sizes[slot]
            owned[shard].add(slot)
        else:
            homeless.append(slot)

    def put(slot: int, shard: int) -> None:
        placed[slot] = shard
        loads[shard] += sizes[slot]
        owned[shard].add(slot)

    for slot in sorted(homeless, key=lambda s: (-sizes[s], s)):
        put(slot, loads.index(min(loads)))
    mean = sum(loads) / shards
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fits = [slot for slot in owned[full] if 0 < sizes[slot] < gap]
        if gap <= slack * mean or not fits:
            return placed
        slot = min(fits, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        owned[full].remove(slot)
        loads[full] -= sizes[slot]
        put(slot, empty)


def save_map(spark: SparkSession, folder: str, version: int, placed: dict[int, int]) -> None:
    """Store a version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    rows = spark.read.parquet(f"{folder}/version={version}").select("virtual_slot", "shard")
    return {slot: shard for slot, shard in rows.collect()}


def sharded(docs: DataFrame, shards: int, folder: str, version: int = 1, slots: int = SLOTS) -> DataFrame:
    """Each row of ``docs`` with its shard, such that shards hold near equal bytes.

    Returns ``doc_id, size, text_crc32, virtual_slot, shard, slot``; ``slot`` counts
    the rows of a shard from 0 without gaps. ``size`` is the text's UTF-8 bytes plus
    ``RECORD_BYTES``; a null text counts as empty. Rows hash by id, size and
    checksum, so rows that share an id or a text spread; only rows equal in both
    meet in one slot. The map is stored as ``version`` in ``folder``, from which the
    rows take their shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    crc = F.crc32(F.encode(text, "UTF-8"))
    records = docs.select("doc_id", record_bytes(F.col("text").cast("string")).alias("size"), crc.alias("text_crc32"))
    records = records.withColumn("virtual_slot", slot_of(F.col("doc_id"), F.col("size"), F.col("text_crc32"), slots=slots))
    sizes = slot_sizes(records)
    save_map(docs.sparkSession, folder, version, assigned({slot: size for slot, (size, _) in sizes.items()}, shards))
    placed = load_map(docs.sparkSession, folder, version)
    before, first = [0] * shards, []
    for slot in sorted(placed):
        first.append((slot, placed[slot], before[placed[slot]]))
        before[placed[slot]] += sizes[slot][1]
    mapping = docs.sparkSession.createDataFrame(first, "virtual_slot int, shard int, rows_before long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "size", "text_crc32"))
    # The map has at most one row per virtual slot, however many records there are.
    return (
        records.withColumn("position", in_slot - 1)
        .join(F.broadcast(mapping), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("rows_before") + F.col("position")).alias("slot"))
    )
