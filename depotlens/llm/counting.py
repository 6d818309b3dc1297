"""Counting 64-bit codes over a whole corpus.

Each task counts its own codes first and sends them on as packed arrays, one
for each range of codes, so that the shuffle moves a few large rows instead of
one for every code. Frequent codes arrive once from each task and never heap
up in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depotlens.llm.words import mix

# Different codes that a task holds before it sends them on.
HELD = 3_000_000
PACKED = "bucket int, codes binary, counts binary"


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted codes with their counts."""
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    begin = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[begin], np.add.reduceat(counts, begin) if len(begin) else counts


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(codes) % np.uint64(buckets)).astype(np.int32)


def by_bucket(codes: np.ndarray, other: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket with its codes and, in the same order, ``other``."""
    bucket = bucket_of(codes, buckets)
    order = np.argsort(bucket, kind="stable")
    some, begin = np.unique(bucket[order], return_index=True)
    codes, other = codes[order], other[order]
    ends = [*begin[1:].tolist(), len(codes)]
    pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(begin.tolist(), ends)], pa.binary())
    return pa.record_batch([pa.array(some), pack(codes), pack(other)], names=["bucket", "codes", "counts"])


def count_codes(rows: DataFrame, codes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], buckets: int,
                least: int = 1) -> DataFrame:
    """Codes that occur at least ``least`` times with their counts, packed into one row for each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            for codes in codes_of(batch):
                held.append(np.unique(codes, return_counts=True))
                if sum(len(c) for c, _ in held) > HELD:
                    held = [add_up(held)]
                    if len(held[0][0]) > HELD // 2:
                        yield by_bucket(*held.pop(), buckets)
        if held:
            yield by_bucket(*add_up(held), buckets)

    def merge(table: pa.Table) -> pa.Table:
        parts = [(np.frombuffer(a, np.uint64), np.frombuffer(b, np.int64))
                 for a, b in zip(table["codes"].to_pylist(), table["counts"].to_pylist())]
        codes, counts = add_up(parts)
        some = counts >= least
        return pa.table({"bucket": table["bucket"].slice(0, 1), "codes": pa.array([codes[some].tobytes()], pa.binary()),
                         "counts": pa.array([counts[some].tobytes()], pa.binary())})

    return rows.mapInArrow(count, PACKED).groupBy("bucket").applyInArrow(merge, PACKED)


def unpack(rows: list) -> tuple[np.ndarray, np.ndarray]:
    """Collected rows as sorted codes and their counts."""
    return add_up([(np.frombuffer(r["codes"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in rows])
