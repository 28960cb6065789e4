"""Place documents in shards through a lookup table filled by the shards' own permutations.

Every shard orders the slots of a table of prime size by a permutation of its own. The shards
take turns, each claiming the first slot of its order that is still free, until the table is
full. Shards so get equal parts of the table, to within one slot a turn, and when a shard
joins or leaves, few other slots change hands. A document's key is hashed to a slot; the table
has a fixed, small size, so it is sent to every task and placing a document is one lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = tuple(f"shard-{k:03d}" for k in range(64))
TABLE_SIZE = 16381


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot the position in ``shards`` of its owner; ``size`` is a prime of at least 100 slots a shard."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and differ")
    if size < 100 * len(shards) or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime of at least 100 slots for each shard")
    start = [xxhash.xxh64_intdigest(name, 1) % size for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (size - 1) + 1 for name in shards]
    owner, free = [-1] * size, size
    while free:
        for k in range(len(shards)):
            while owner[start[k]] >= 0:
                start[k] = (start[k] + step[k]) % size
            owner[start[k]] = k
            free -= 1
            if not free:
                break
    return owner


def assign_shards(
    docs: DataFrame, shards: Sequence[str] = SHARDS, keys: Sequence[str] = ("doc_id",), size: int = TABLE_SIZE
) -> DataFrame:
    """``docs`` with ``slot`` and ``shard`` (input columns of these names are replaced).

    Rows with equal keys share a shard. A row whose keys are all null is placed by its text
    instead, so that such rows spread over the shards; without text too it goes to the shard of
    the empty key.
    """
    missing = F.coalesce(*[F.col(k).cast("string") for k in keys]).isNull()
    slot = F.pmod(F.when(missing, F.xxhash64("text")).otherwise(F.xxhash64(*keys)), F.lit(size)).cast("int")
    owners = [(slot, shards[k]) for slot, k in enumerate(lookup_table(shards, size))]
    table = docs.sparkSession.createDataFrame(owners, "slot int, shard string")
    # The table has ``size`` short rows whatever the number of documents.
    return docs.drop("slot", "shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"
    )
