"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Slot counts therefore differ by at most one, and
adding or removing a shard remaps few keys other than its own.
"""

import math
from collections.abc import Sequence
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
# Capped because the lookup table is broadcast, at two integers per slot.
MAX_TABLE_SIZE = 1 << 22


def build_slot_table(
    shard_ids: Sequence[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard ID for each slot. The result depends on the set of shard IDs, not on their order."""
    is_prime = table_size > 1 and all(
        table_size % factor for factor in range(2, math.isqrt(table_size) + 1)
    )
    if not is_prime or table_size > MAX_TABLE_SIZE:
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    shard_ids = sorted(set(shard_ids))
    if not 0 < len(shard_ids) <= table_size:
        raise ValueError(
            "there must be at least one shard, and no more than there are slots"
        )

    # The table size is prime, so any step visits every slot once: an offset and a step define a permutation.
    cursors = {
        shard: xxhash.xxh64_intdigest(b"offset %d" % shard) % table_size
        for shard in shard_ids
    }
    steps = {
        shard: xxhash.xxh64_intdigest(b"step %d" % shard) % (table_size - 1) + 1
        for shard in shard_ids
    }
    slot_to_shard: list[int | None] = [None] * table_size
    for shard in islice(cycle(shard_ids), table_size):
        slot, step = cursors[shard], steps[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + step) % table_size
        slot_to_shard[slot], cursors[shard] = shard, slot
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shard_ids: Sequence[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using a key hash and a broadcast lookup, without a shuffle.

    Existing columns with those names are replaced, so data can be resharded. Rows with equal keys go to
    the same shard, as do all rows with a null key. The key is hashed as a string so that the assignment does
    not depend on the width of its type. For balanced shards, use at least 100 slots per shard.
    """
    slot_to_shard = build_slot_table(shard_ids, table_size)
    lookup = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int32()),
            "shard": pa.array(slot_to_shard, pa.int32()),
        }
    )
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(table_size)).cast(
        "int"
    )
    with_slots = df.withColumn("slot", slot).drop("shard")
    return with_slots.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup)), "slot", "left"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shard_ids: Sequence[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` to a new Parquet table partitioned by shard, and return the written table.

    A shard that is too large for one task, for example because of a hot key, is split across several tasks.
    """
    sharded_df = assign_shards(df, shard_ids, key_col, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)
