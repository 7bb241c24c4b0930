"""Dealing a corpus into shards of nearly equal size through fixed virtual slots.

Every record hashes into one of a few thousand slots, and a small map says which
shard holds a slot. The map has a version: to rebalance, or to add a shard, the
sizes of the slots are summed and some slots get another shard in the next version.
Records never need to be hashed anew, and only those of the edited slots move. Versions
are stored in a table, so that the next run starts from the last one.

Defined results: a null text has 0 bytes, like an empty one. Records with equal keys
share a slot; ``key`` may name several columns, so that they needn't. An empty table
keeps the even first map. Columns named like the added ones are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import path_exists

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """The shard of each slot, in one version."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def even(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        return cls(1, shards, tuple(s % shards for s in range(slots)))

    def column(self, slot: Column) -> Column:
        return F.array(*map(F.lit, self.shard_of))[slot]

    def rebalanced(self, sizes: dict[int, int], shards: int | None = None) -> SlotMap:
        """The next version, for this or another number of shards, edited until no single move or swap evens it out further.

        Slots of shards that are given up go to the lightest of the others.
        """
        count = shards or self.shards
        held: list[dict[int, int]] = [{} for _ in range(count)]
        load = [0] * count
        homeless = []
        for slot, shard in enumerate(self.shard_of):
            if shard < count:
                held[shard][slot] = sizes.get(slot, 0)
                load[shard] += sizes.get(slot, 0)
            else:
                homeless.append(slot)
        for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
            to = load.index(min(load))
            held[to][slot] = sizes.get(slot, 0)
            load[to] += sizes.get(slot, 0)
        while True:
            full, spare = load.index(max(load)), load.index(min(load))
            gap = load[full] - load[spare]
            out = self._best_move(held[full], held[spare], gap)
            if not out:
                break
            for slot, a, b in ((out[0], full, spare), (out[1], spare, full)):
                if slot is not None:
                    size = held[a].pop(slot)
                    held[b][slot] = size
                    load[a] -= size
                    load[b] += size
        shard_of = list(self.shard_of)
        for shard, slots in enumerate(held):
            for slot in slots:
                shard_of[slot] = shard
        return SlotMap(self.version + 1, count, tuple(shard_of))

    @staticmethod
    def _best_move(full: dict[int, int], spare: dict[int, int], gap: int) -> tuple[int, int | None] | None:
        """The slot to move, and perhaps one to take back, that brings two shards closest together."""
        give = sorted((size, slot) for slot, size in full.items() if size)
        take = [(0, None), *sorted((size, slot) for slot, size in spare.items() if size)]
        best, at = None, 0
        for size, slot in give:  # the size to take back grows with the size given away
            while at + 1 < len(take) and 2 * (size - take[at + 1][0]) >= gap:
                at += 1
            for k in (at, at + 1):
                if k < len(take) and 0 < size - take[k][0] < gap:
                    off = abs(2 * (size - take[k][0]) - gap)
                    if best is None or off < best[0]:
                        best = (off, slot, take[k][1])
        return best and (best[1], best[2])

    def save(self, spark: SparkSession, path: str) -> None:
        """Append this version to the table of all versions at ``path``."""
        rows = [(self.version, self.shards, list(self.shard_of))]
        spark.createDataFrame(rows, "version int, shards int, shard_of array<int>").coalesce(1).write.mode("append").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """The given version, or the last."""
        versions = spark.read.schema("version int, shards int, shard_of array<int>").parquet(path)
        if version is not None:
            versions = versions.filter(F.col("version") == version)
        row = versions.orderBy(F.desc("version")).first()
        return cls(row.version, row.shards, tuple(row.shard_of))


def slot_of(keys: list[Column], slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and of the line end after it."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_sizes(docs: DataFrame, keys: list[str], text: str = "text", slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Bytes and records of every slot in use; at most ``slots`` rows reach the driver."""
    rows = docs.select(slot_of([docs[k] for k in keys], slots).alias("slot"), stored_bytes(docs[text]).alias("size")).groupBy("slot").agg(
        F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    return {r.slot: (r["size"], r.n) for r in rows}


def next_map(spark: SparkSession, sizes: dict[int, int], shards: int, maps: str | None = None) -> SlotMap:
    """The map for these bytes of each slot, edited from the last version in the table ``maps``.

    An edited map is stored there as the next version. Without a table, or if it doesn't exist yet, the even map is edited.
    """
    last = SlotMap.load(spark, maps) if maps and path_exists(spark, maps) else None
    edited = (last or SlotMap.even(shards)).rebalanced(sizes, shards)
    if last and (last.shards, last.shard_of) == (edited.shards, edited.shard_of):
        return last
    if maps:
        edited.save(spark, maps)
    return edited


def balanced_map(docs: DataFrame, shards: int, keys: list[str], text: str = "text", maps: str | None = None) -> SlotMap:
    return next_map(docs.sparkSession, {s: size for s, (size, _) in slot_sizes(docs, keys, text).items()}, shards, maps)


def assign(docs: DataFrame, slot_map: SlotMap, keys: list[str]) -> DataFrame:
    """The documents with their ``virtual_slot`` and ``shard``."""
    slot = slot_of([docs[k] for k in keys], len(slot_map.shard_of))
    return docs.withColumns({"virtual_slot": slot, "shard": slot_map.column(slot)})


def manifest(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", maps: str | None = None) -> DataFrame:
    """Where each document goes: its shard and its place there, numbered without gaps from 0.

    A place is the number of records in the shard's earlier slots plus the rank in
    the own slot, so numbering sorts one slot at a time, never a whole shard.
    """
    sizes = slot_sizes(docs, [key], text)
    slot_map = next_map(docs.sparkSession, {s: size for s, (size, _) in sizes.items()}, shards, maps)
    before, next_place = [], [0] * shards
    for slot, shard in enumerate(slot_map.shard_of):
        before.append(next_place[shard])
        next_place[shard] += sizes.get(slot, (0, 0))[1]
    rows = docs.select(
        docs[key].alias("key"), stored_bytes(docs[text]).alias("size"),
        F.crc32(F.coalesce(docs[text], F.lit("")).cast("binary")).alias("text_crc32"),
        slot_of([docs[key]]).alias("virtual_slot"))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("key", "size", "text_crc32"))
    place = F.array(*map(F.lit, before))[F.col("virtual_slot")] + rank - 1
    return rows.select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"),
        slot_map.column(F.col("virtual_slot")).alias("shard"), place.cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(slot_map.version).alias("map_version"))
