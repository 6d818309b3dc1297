"""Writing documents as raw token ids, with keyed access.

The ids of all documents lie one after another, in the order of the keys, in
files of plain little-endian integers that a trainer can map into memory. A
minimal perfect hash index finds a document by its key: the hash gives each
stored key a place of its own in arrays of offsets without keeping the keys,
and a fingerprint at that place tells a stored key from an unknown one.

The files are written by the tasks through Arrow's file systems (local, HDFS,
S3, GCS). Only the files of tasks that succeeded are listed in the index.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotlens.llm.words import SPACED, Words, hash_words, mix, slices, split_words
from depotlens.sources.tables import write_and_read

KEYS_PER_BUCKET = 50_000
READ_BYTES = 8 << 20
# Different words whose ids a process remembers; about 40 bytes each.
MEMORY = 1_000_000
# Words encoded in one text.
JOINED = 500

_ENTRY = "key_hash long, fingerprint int, part int, file string, at long, n_tokens long"
_BUCKET = ("bucket long, sizes array<long>, bits binary, fingerprints binary, files array<string>, parts array<int>, "
           "file binary, at binary, n_tokens binary, twins binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).replace("file:/", "file:///", 1)
                                  if path.startswith(("s3a:", "file:/")) and "file://" not in path else path)


class _Encoder:
    """A tokenizer that remembers the ids of the words it has met, up to ``MEMORY`` of them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        # A task has one core; threads for single words cost more than they do.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        special = [(t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.mark = special[0] if special else None
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flat(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``encode``, but many words go in one text, parted by a special token, which is faster."""
        if self.mark is None:
            return self.encode(words)
        text, mark = self.mark
        joined = [text.join(words[k:k + JOINED]) + text for k in range(0, len(words), JOINED)]
        ids, _ = self.encode(joined)
        ends = np.flatnonzero(ids == mark)
        if len(ends) != len(words):  # a word has the token itself
            return self.encode(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def places(self, hashes: np.ndarray, words: Words, first: np.ndarray) -> np.ndarray:
        """Where the ids of different words are remembered; ``hashes`` are sorted, and ``first`` is where each word occurs."""
        if len(self.hashes) > MEMORY:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            raw = words.data.tobytes()
            start, end = words.start[first[new]].tolist(), words.end[first[new]].tolist()
            ids, sizes = self.encode_words([raw[a:b].decode() for a, b in zip(start, end)])
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.at = np.insert(self.at, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.hashes, hashes)
        return at


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _flat(encoded: list) -> tuple[np.ndarray, np.ndarray]:
    ids = [e.ids for e in encoded]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes


def encode(texts: pa.Array, definition: str, end: int, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows, each followed by ``end``, and the number of ids of each row.

    With ``by_word`` each different word is encoded once. That gives the same
    ids if the tokenizer drops white space and never joins words across it.
    """
    encoder = _encoder(definition)
    if not by_word:
        ids, sizes = encoder.encode(texts.fill_null("").to_pylist())
        return np.insert(ids, np.cumsum(sizes), end).astype(np.uint32), sizes + 1
    words = split_words(texts, SPACED)
    hashes, first, which = np.unique(hash_words(words), return_index=True, return_inverse=True)
    place = encoder.places(hashes, words, first)[which]
    count, begin = encoder.sizes[place], encoder.at[place]
    before = np.concatenate([[0], np.cumsum(count)])
    ids = encoder.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
    edges = before[words.first]
    return np.insert(ids, edges[1:], np.uint32(end)), np.diff(edges) + 1


def write_tokens(docs: DataFrame, key: str, text: str, tokenizer: str, end: int, path: str,
                 by_word: bool = False) -> DataFrame:
    """Write the ids of all documents below ``path`` and return the stored index.

    ``tokenizer`` is the JSON definition of a tokenizer. A null text has only
    the ``end`` id; null keys come first; rows that share a key follow one
    another and are told apart by their number. Other columns play no part.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    largest = max(end, _encoder(tokenizer).tokenizer.get_vocab_size() - 1)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    folder = f"{path}/ids"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # A task that runs again writes another file; the lost one is in no index.
        name = f"part-{part:06d}-{uuid.uuid4().hex}.{kind[1:]}"
        store, where = _open(folder)
        store.create_dir(where)
        at, last, number = 0, None, 0
        with store.open_output_stream(f"{where}/{name}") as out:
            for batch in batches:
                row = 0
                for texts in slices(batch.column(1)):
                    ids, sizes = encode(texts, definition.value, end, by_word)
                    out.write(ids.astype(kind).tobytes())
                    keys = batch.column(0).slice(row, len(texts))
                    # Rows with the same key are neighbours.
                    hashes = keys.to_numpy(zero_copy_only=False)
                    fresh = np.append(last is None or hashes[0] != last, hashes[1:] != hashes[:-1])
                    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(texts)), -1))
                    copy = np.where(begin < 0, number + 1 + np.arange(len(texts)), np.arange(len(texts)) - begin)
                    last, number = hashes[-1], int(copy[-1])
                    yield pa.record_batch([keys, batch.column(2).slice(row, len(texts)), pa.array(copy), pa.array(np.full(len(texts), part, np.int32)),
                                           pa.array([name] * len(texts)), pa.array(at + np.cumsum(sizes) - sizes),
                                           pa.array(sizes)],
                                          names=["hash", "proof", "copy", "part", "file", "at", "n_tokens"])
                    at, row = at + int(sizes.sum()), row + len(texts)

    ordered = (docs.select(docs[key].alias("key"), docs[text].alias("text"), F.xxhash64(docs[text]).alias("tie"))
               # The tie lets rows that share a key spread over tasks.
               .repartitionByRange(F.col("key").asc_nulls_first(), "tie")
               .sortWithinPartitions(F.col("key").asc_nulls_first(), "tie")
               .select(F.xxhash64("key").alias("hash"), "text", F.hash("key").alias("proof")))
    written = write_and_read(spark, ordered.mapInArrow(
        write, "hash long, proof int, copy long, part int, file string, at long, n_tokens long"), f"{path}/places")
    # A key whose rows lie in several files goes on counting from one file to the next.
    more = written.groupBy("hash", "proof", "part").agg((F.max("copy") + 1).alias("n")).groupBy("hash", "proof").agg(
        F.count("*").alias("parts"), F.collect_list(F.struct("part", "n")).alias("n")).where("parts > 1")
    split = written.join(more.select("hash", "proof", "n"), ["hash", "proof"], "left").withColumn("copy", F.expr(
        "copy + coalesce(aggregate(filter(n, x -> x.part < part), 0L, (s, x) -> s + x.n), 0L)"))
    entries = split.select(*_names("hash", "proof", "copy"), "part", "file", "at", "n_tokens")
    buckets = max(1, -(-written.count() // KEYS_PER_BUCKET))
    index = (entries.withColumn("bucket", F.pmod("key_hash", F.lit(buckets)))
             .groupBy("bucket").applyInArrow(_build, _BUCKET))
    return write_and_read(spark, index, f"{path}/index")


def _names(key: Column | str, proof: Column | str, copy: str) -> list:
    """Two independent hashes of a key's n-th row: one finds its place, the other proves it.

    Both are made of two hashes of the key, so that keys that share one of them stay apart.
    """
    return [F.xxhash64(F.lit("place"), key, proof, copy).alias("key_hash"),
            F.hash(F.lit("proof"), key, proof, copy).alias("fingerprint")]


def _level(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


def _build(table: pa.Table) -> pa.Table:
    """Find a place for each key: a key alone at its hash stays there, others try again on the next level.

    Keys with the same 64 bits would never part. They come last, with their hashes as a list.
    """
    hashes = table["key_hash"].to_numpy().view(np.uint64)
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    twins = np.flatnonzero(count[which] > 1)
    left, taken, sizes = np.flatnonzero(count[which] == 1), [np.zeros(0, bool)], []
    rank, placed = np.zeros(len(hashes), np.int64), 0
    while len(left):
        size = 2 * len(left)
        at = _level(hashes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        stays = alone[at]
        rank[left[stays]] = placed + np.cumsum(alone)[at[stays]] - 1
        placed += int(alone.sum())
        taken.append(alone)
        sizes.append(size)
        left = left[~stays]
    rank[twins] = placed + np.arange(len(twins))
    order = np.argsort(rank)
    files, which = np.unique(table["file"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    parts = np.zeros(len(files), np.int32)
    parts[which] = table["part"].to_numpy()
    column = lambda values, kind: pa.array([np.ascontiguousarray(values[order], kind).tobytes()], pa.binary())
    return pa.table([pa.array([table["bucket"][0].as_py()], pa.int64()), pa.array([sizes], pa.list_(pa.int64())),
                     pa.array([np.packbits(np.concatenate(taken)).tobytes()], pa.binary()),
                     column(table["fingerprint"].to_numpy(), "<i4"), pa.array([files.tolist()], pa.list_(pa.string())),
                     pa.array([parts.tolist()], pa.list_(pa.int32())), column(which, "<i4"),
                     column(table["at"].to_numpy(), "<i8"), column(table["n_tokens"].to_numpy(), "<i8"),
                     pa.array([hashes[twins].tobytes()], pa.binary())],
                    names=[c.split()[0] for c in _BUCKET.split(", ")])


def _find(keys: pa.Table, index: pa.Table) -> pa.Table:
    """Look up the keys of one bucket in its part of the index."""
    if not len(index):
        return keys.select(["row"]).slice(0, 0).append_column("part", pa.array([], pa.int32())).append_column(
            "file", pa.array([], pa.string())).append_column("at", pa.array([], pa.int64())).append_column(
            "n_tokens", pa.array([], pa.int64()))
    own = {name: index[name][0].as_py() for name in index.column_names}
    hashes = keys["key_hash"].to_numpy().view(np.uint64)
    bits = np.unpackbits(np.frombuffer(own["bits"], np.uint8), count=sum(own["sizes"])).astype(bool)
    before = np.cumsum(bits)
    rank, left, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
    for level, size in enumerate(own["sizes"]):
        at = start + _level(hashes[left], level, size)
        rank[left[bits[at]]] = before[at[bits[at]]] - 1
        left, start = left[~bits[at]], start + size
    prints, wanted = np.frombuffer(own["fingerprints"], "<i4"), keys["fingerprint"].to_numpy()
    # Hardly any bucket has such keys, and then two or three.
    twins = np.frombuffer(own["twins"], np.uint64)
    for k, twin in enumerate(twins, len(prints) - len(twins)):
        rank[(hashes == twin) & (wanted == prints[k])] = k
    known = (rank >= 0) & (prints[rank] == wanted)
    rank, file = rank[known], np.frombuffer(own["file"], "<i4")
    return pa.table([keys["row"].filter(pa.array(known)), pa.array(np.array(own["parts"], np.int32)[file[rank]]),
                     pa.array(np.array(own["files"], object)[file[rank]], pa.string()),
                     pa.array(np.frombuffer(own["at"], "<i8")[rank]), pa.array(np.frombuffer(own["n_tokens"], "<i8")[rank])],
                    names=["row", "part", "file", "at", "n_tokens"])


def find_tokens(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Where the documents of ``keys`` lie: the key as ``row.key``, file, offset and number of ids.

    A key that was written for several documents gives a row for each as often
    as ``keys`` has it; an unknown key gives none.
    """
    key = keys.columns[0]
    rows = (keys.groupBy(keys[key].alias("key")).count()
            .select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1)).alias("copy")))
    buckets = index.count()
    hashed = rows.select(F.struct("key").alias("row"), *_names(F.xxhash64("key"), F.hash("key"), "copy")).withColumn(
        "bucket", F.pmod("key_hash", F.lit(max(1, buckets))))
    kind = f"row {hashed.schema['row'].dataType.simpleString()}, part int, file string, at long, n_tokens long"
    return hashed.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_find, kind)


def read_tokens(places: DataFrame, path: str) -> DataFrame:
    """Read found documents back: ``start``, the number of ids in all files before it, ``n_tokens`` and
    ``ids_crc32``, the checksum of the ids as 32-bit integers."""
    folder = f"{path}/ids"
    spark = places.sparkSession
    written = spark.read.parquet(f"{path}/places")
    # A row for each file.
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    files = files.select("part", F.coalesce(F.sum("size").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = _open(folder)
        name, source = None, None
        for batch in batches:
            sums = np.zeros(len(batch), np.int64)
            at, size = (batch[c].to_numpy() for c in ("at", "n_tokens"))
            file = batch["file"].to_pylist()
            row = 0
            while row < len(batch):
                if file[row] != name:
                    name, source = file[row], store.open_input_file(f"{where}/{file[row]}")
                kind = np.dtype(f"<{name[-2:]}")
                # Neighbouring documents are read at once.
                stop, limit = row + 1, at[row] + READ_BYTES
                while stop < len(batch) and file[stop] == name and at[stop] + size[stop] <= limit:
                    stop += 1
                ids = np.frombuffer(source.read_at(int(at[stop - 1] + size[stop - 1] - at[row]) * kind.itemsize,
                                                   int(at[row]) * kind.itemsize), kind).astype("<u4")
                for k in range(row, stop):
                    begin = at[k] - at[row]
                    sums[k] = zlib.crc32(ids[begin:begin + size[k]].data)
                row = stop
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums)], names=[*batch.schema.names, "ids_crc32"])

    rows = places.repartitionByRange("part", "at").sortWithinPartitions("part", "at")
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", ids_crc32 long"
    return (rows.mapInArrow(read, kind).join(F.broadcast(files), "part")
            .select("row.key", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))
