"""Dealing documents to shards by jump consistent hashing.

A document's key and the number of shards alone decide its shard, so no table
of the ring is kept anywhere. When one shard is added, a document either stays
or moves into the new shard; about one in ``shards + 1`` moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: it jumps ahead through the shard counts at which it would have moved."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * _STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        on = ahead < shards
        moving = moving[on]
        shard[moving] = ahead[on]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key of any type; all null keys share one shard."""
    @F.arrow_udf("int")
    def place(hashes: pa.Array) -> pa.Array:
        return pa.array(jump(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards))

    return place(F.xxhash64(key))


def _running_number(shard: Column) -> Column:
    """How many earlier rows of the same task have the row's shard."""
    @F.arrow_udf("long")
    def number(shards: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[int, int] = {}
        for batch in shards:
            values = batch.to_numpy(zero_copy_only=False)
            out = np.zeros(len(values), np.int64)
            for k in np.unique(values).tolist():
                at = np.flatnonzero(values == k)
                out[at] = seen.get(k, 0) + np.arange(len(at))
                seen[k] = seen.get(k, 0) + len(at)
            yield pa.array(out)

    return number(shard)


def write_shards(docs: DataFrame, key: str, shards: int, path: str) -> DataFrame:
    """Write ``docs`` as ``shards`` folders below ``path`` and return them with their places.

    The result has the whole row as the struct ``doc``, its ``shard``, and its
    ``slot``, which counts from 0 without gaps in each shard. Keeping the row in
    a struct leaves columns of any name alone. A large shard is split over
    several tasks and files, so one that holds most rows doesn't slow the rest.
    Repeated rows each get a slot; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    placed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), shard_of(docs[key], shards).alias("shard"))
    (placed.hint("rebalance", "shard")
     .withColumns({"part": F.spark_partition_id(), "place": _running_number(F.col("shard"))})
     .write.partitionBy("shard").parquet(path))
    stored = spark.read.schema(placed.select("doc", F.lit(0).alias("part"), F.lit(0).cast("long").alias("place"),
                                             "shard").schema).parquet(path)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each writing task and shard, however many documents there are.
    parts = stored.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(parts), ["shard", "part"]).select(
        "doc", "shard", (F.col("before") + F.col("place")).alias("slot"))
