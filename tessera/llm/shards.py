"""Placement of rows in shards through a lookup table that shards fill by turns.

Every shard has its own order of preference over the slots of a table of prime size, and the
shards take turns in claiming the first free slot of their order.  All shards get the same number
of slots, give or take one, and adding or removing a shard moves few keys between the others.  A
key is placed by its hash: one lookup, whatever the number of shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime; the table takes under 1 MB, so every task can hold it.
SLOTS = 65_537


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The place in ``shards`` of the owner of each slot.  ``slots`` must be prime, and at least
    the number of shards, whose names must differ."""
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: not a prime number")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, and a slot each")
    steps = [1 + zlib.crc32(f"step {name}".encode()) % (slots - 1) for name in shards]
    wanted = [zlib.crc32(f"first {name}".encode()) % slots for name in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        slot, step = wanted[shard], steps[shard]
        while owner[slot] >= 0:
            slot = (slot + step) % slots
        owner[slot] = shard
        wanted[shard] = (slot + step) % slots
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The lookup table: ``slot`` and the name of its ``shard``."""
    owned = [(slot, shards[owner]) for slot, owner in enumerate(claim_slots(shards, slots))]
    return spark.createDataFrame(owned, "slot int, shard string")


def place(df: DataFrame, keys: Sequence[str | Column], shards: Sequence[str],
          slots: int = SLOTS, name: str = "shard") -> DataFrame:
    """``df`` with the shard of each row in the column ``name``, replacing one of that name.

    Rows that agree in ``keys`` meet in one shard, rows without keys too; name more columns to
    spread a frequent key.  Nothing is shuffled: the table of ``slots`` rows goes to every task.
    """
    table = slot_table(df.sparkSession, shards, slots).withColumnsRenamed(
        {"slot": "__slot", "shard": "__shard"})
    hashed = df.withColumn("__slot", F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int"))
    placed = hashed.join(F.broadcast(table), "__slot", "left")
    return placed.withColumn(name, F.col("__shard")).drop("__slot", "__shard")
