"""Sharding by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size. Shards take
turns claiming the first free slot they prefer, so each owns almost the same number of slots. A
row's key hashes to a slot, and the slot names the shard: one look-up whatever the number of
shards. When a shard joins or leaves, few slots change hands besides those it gains or gives up.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.llm import common

#: Slots of the table: a prime, at least a hundred times the number of shards.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _number(name: str, use: bytes) -> int:
    return int.from_bytes(blake2b(name.encode(), digest_size=8, person=use).digest(), "big")


def lookup_table(shards: list[str] | tuple[str, ...], slots: int = SLOTS) -> list[str]:
    """The shard of each slot. ``slots`` must be a prime, so that every step width reaches all
    slots. Shard names count once, and their order doesn't matter."""
    names = sorted(set(shards))
    if not names or slots < len(names) or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("a lookup table needs a shard at least, and a prime number of slots not below the number of shards")
    at = [_number(n, b"start") % slots for n in names]
    step = [_number(n, b"step") % (slots - 1) + 1 if slots > 2 else 1 for n in names]
    table: list[str] = [""] * slots
    free = slots
    while True:
        for i, name in enumerate(names):
            while table[at[i]]:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = name
            free -= 1
            if not free:
                return table


def place(df: DataFrame, key: Column, shards: list[str] | tuple[str, ...] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(row, slot, shard): each input row, as a struct, with its place. Rows of equal key share a
    slot; a null key is a key like any other. The table has ``slots`` rows, so broadcasting it is
    safe whatever the input, and no input row is shuffled."""
    table = df.sparkSession.createDataFrame(list(enumerate(lookup_table(shards, slots))), "slot long, shard string")
    return common.packed(df, slot=F.pmod(F.xxhash64(key), F.lit(slots))).join(F.broadcast(table), "slot").select("row", "slot", "shard")


def write_shards(df: DataFrame, key: Column, path: str, shards: list[str] | tuple[str, ...] = SHARDS, rows_per_file: int = 1_000_000) -> None:
    """Write each shard to its own folder ``path/shard=NAME``, in files of bounded size."""
    placed = place(df, key, shards)
    # Slots, not shards, spread the rows over tasks, so a shard is written by as many as it needs.
    placed.repartition("slot").select("row.*", "shard").write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def document_shards(docs: DataFrame) -> DataFrame:
    """(doc_id, slot, shard) of each document. A document without an id is placed by its text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.col("text")))
    return place(docs.select("doc_id", "text"), key).select("row.doc_id", "slot", "shard")


def document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_shards(common.documents(spark, data_dir))
