"""Place rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """Shard number of every slot of a table with a prime number of slots.

    Every shard prefers the slots in an order of its own, which its name gives.
    They take turns claiming their next free slot, so all get the same number
    of slots, give or take one. If a shard comes or goes, few slots of the
    others change.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    draw = lambda name, use: int.from_bytes(hashlib.sha256(f"{use}:{name}".encode()).digest()[:8], "big")
    at = [draw(s, "offset") % size for s in shards]
    skip = [draw(s, "skip") % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while free:
        for number in range(len(shards)):
            while table[at[number]] >= 0:
                at[number] = (at[number] + skip[number]) % size
            table[at[number]] = number
            free -= 1
            if not free:
                break
    return table


def assign_shards(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with shard_slot and shard (a name) by the value of ``key``.

    Rows of one key share a shard. NULL is a key like any other. Columns of
    those names are replaced. Nothing is shuffled: the table has ``size``
    entries whatever the data, and goes to every task.
    """
    # A constant expression, folded into one array when the query is planned.
    table = F.split(F.lit(",".join(map(str, lookup_table(shards, size)))), ",").cast("array<int>")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    named = F.lit(shards)
    return rows.withColumn("shard_slot", slot).withColumn("shard", F.element_at(named, F.element_at(table, F.col("shard_slot") + 1) + 1))
