"""Placing rows on shards through a lookup table that shards fill by turns.

Every shard has its own order of preference over the slots of a prime-sized
table. Taking turns, each claims the next free slot it prefers, so shards get
equal shares, and when one leaves, few slots change hands. A row's slot is the
hash of its key; the table is small and fixed in size, whatever the data.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table; a prime, and many times the number of shards.
SLOTS = 65_537


def _number(text: str, salt: str) -> int:
    return int.from_bytes(blake2b(f"{salt}:{text}".encode(), digest_size=8).digest(), "little")


def fill_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard, as its number in the list, that owns each slot.

    `slots` must be a prime: then a shard's preferences, which start anywhere
    and go on in equal steps, reach every slot.
    """
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("name between one and as many distinct shards as there are slots")
    # Turns follow the names, so that the order of the list doesn't matter.
    turns = sorted(range(len(shards)), key=lambda k: shards[k])
    at = {k: _number(shards[k], "start") % slots for k in turns}
    step = {k: _number(shards[k], "step") % (slots - 1) + 1 for k in turns}
    owner = np.full(slots, -1, dtype=np.int32)
    free = slots
    while free:
        for k in turns[:free]:
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % slots
            owner[at[k]] = k
            free -= 1
    return owner


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key, from a hash of its text. Rows without a key share one slot per key type."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS, into: str = "shard") -> DataFrame:
    """Add the name of each row's shard as the column `into`, in place of one of that name.

    The table travels to the tasks as a broadcast of `slots` rows; placing a
    row takes one look-up and moves no data. Equal keys go to one shard, so
    choose a key that tells rows apart. A null key is a key like any other.
    """
    owner = fill_table(shards, slots).tolist()
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[k]) for slot, k in enumerate(owner)], "placement_slot int, placement_shard string"
    )
    own = [c for c in rows.columns if c.lower() != into.lower()]
    marked = rows.select(*(F.col(f"`{c}`").alias(f"own_{k}") for k, c in enumerate(own)), slot_of(key, slots).alias("placement_slot"))
    return marked.join(F.broadcast(table), "placement_slot").select(
        *(F.col(f"own_{k}").alias(c) for k, c in enumerate(own)), F.col("placement_shard").alias(into)
    )
