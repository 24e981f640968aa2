"""Placing documents in shards through a lookup table that the shards fill in turns.

Each shard has its own order of preference over the slots of a prime-sized table. In turns,
every shard claims the first slot of its order that is still free, until none is. All shards
end up with equally many slots, give or take one, and when a shard is added or removed
nearly all other slots keep their owner. A document's slot is a hash of its id.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import read_table

#: Slots of the table, a prime. It bounds the broadcast and should be 100 times the shards or more.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of its owner."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, and no more of them than slots")
    hashes = [int.from_bytes(hashlib.sha256(s.encode()).digest()[:16]) for s in shards]
    at, step = [h % slots for h in hashes], [h // slots % (slots - 1) + 1 for h in hashes]
    owner, claimed = [-1] * slots, 0
    while True:
        for i in range(len(shards)):
            while owner[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            owner[at[i]] = i
            claimed += 1
            if claimed == slots:
                return owner


def place(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with a last column ``shard``, the name of each document's shard.

    A document's place depends on its id alone; without an id, on its text. Rows that repeat
    an id meet in one shard. An existing column ``shard`` is replaced.
    """
    table = [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, slots))]
    owners = F.broadcast(docs.sparkSession.createDataFrame(table, "slot int, shard string"))
    docs = docs.drop("shard")
    key = F.when(docs["doc_id"].isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    columns = [docs[c] for c in docs.columns]
    return docs.join(owners, F.pmod(key, F.lit(slots)) == owners["slot"]).select(*columns, owners["shard"])


def names(count: int) -> list[str]:
    """Shard names that stay the same when shards are added after them."""
    return [f"shard-{i:05d}" for i in range(count)]


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 64) -> DataFrame:
    """The shard of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")).alias("text"))
    return place(docs, names(shards)).select("doc_id", "shard")
