"""Finding near copies of documents by MinHash.

Documents with the same set of shingles form a class, of which one goes on.
The minima of many universal hash functions make its signature. Classes that
agree on a whole band of minima may be near copies; all that such agreements
connect, directly or not, form a family. Within a family, pairs whose
signatures are too different are passed over and the others are compared on
their full sets. A large family is compared in blocks over many tasks.

Comparing needs no list of pairs: a search walks from class to class and stops
looking at those it has reached, as only what is connected matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.components import connected_components
from depotlens.llm.words import SPACED, hash_words, mix, slices, split_words, windows
from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read

BANDS, ROWS = 30, 5
# Pairs as similar as asked for agree on no band with a chance below 1e-5 at 0.8 and 1e-7 at 0.85.
_CHUNK = 1 << 13
# Shingles compared in one task, about 100 MB.
BLOCK_SHINGLES = 6_000_000
# Standard deviations that a signature may fall short of the similarity asked for.
_SLACK = 6


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each row as hashes, one row after another, and where each row begins."""
    words = split_words(texts, SPACED, lower=True)
    hashes, counts = hash_words(words), words.counts
    grams, at = windows(hashes, words.first, n)
    rows = words.row
    short = np.flatnonzero((counts > 0) & (counts < n))
    whole = mix(np.array([np.add.reduce(hashes[a:b] * mix(np.arange(1, b - a + 1, dtype=np.uint64) + np.uint64(b - a << 8)))
                          for a, b in zip(words.first[short], words.first[short + 1])], np.uint64))
    grams, row = np.concatenate([grams, whole]), np.concatenate([rows[at], short])
    order = np.argsort(grams)
    order = order[np.argsort(row[order], kind="stable")]
    grams, row = grams[order], row[order]
    fresh = np.append(True, (grams[1:] != grams[:-1]) | (row[1:] != row[:-1]))[:len(grams)]
    grams, row = grams[fresh], row[fresh]
    return grams, np.searchsorted(row, np.arange(len(texts) + 1))


def signatures(grams: np.ndarray, first: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """For each row the minima of ``hashes`` functions ``(a * x + b) mod 2**32`` over its set; no row may be empty."""
    draw = np.random.default_rng(seed)
    a = draw.integers(0, 1 << 32, hashes, np.uint32) | np.uint32(1)
    b = draw.integers(0, 1 << 32, hashes, np.uint32)
    x = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(first) - 1, hashes), 0xFFFFFFFF, np.uint32)
    # In pieces that stay in the processor's cache.
    for start in range(0, len(x), _CHUNK):
        stop = min(start + _CHUNK, len(x))
        low, high = np.searchsorted(first, start, "right") - 1, np.searchsorted(first, stop, "left")
        cuts = np.maximum(first[low:high] - start, 0)
        piece, rows = x[start:stop], slice(low, high)
        for k in range(hashes):
            value = piece * a[k]
            value += b[k]
            # The upper half of a product depends on all lower bits, so scramble by it.
            value ^= value >> np.uint32(15)
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(value, cuts))
    return out


_SKETCH = pa.struct([("n_shingles", pa.int64()), ("class_key", pa.binary()), ("bands", pa.list_(pa.int64())),
                     ("signature", pa.binary())])


def _sketch(texts: pa.Array, n: int) -> pa.Array:
    grams, first = shingle_sets(texts, n)
    size = np.diff(first)
    some = np.flatnonzero(size)
    sums = [np.add.reduceat(mix(grams ^ np.uint64(k)), first[some]) if len(some) else np.zeros(0, np.uint64) for k in (1, 2)]
    keys = np.stack(sums, axis=1).astype("<u8")
    minima = signatures(grams, np.append(first[some], len(grams)), BANDS * ROWS)
    band = np.zeros((len(some), BANDS), np.uint64)
    for k in range(ROWS):
        band = mix(band ^ minima[:, k::ROWS])
    band ^= np.arange(BANDS, dtype=np.uint64)[None, :] << np.uint64(56)
    short = (minima & np.uint32(0xFF)).astype(np.uint8)
    full = np.full(len(size), -1)
    full[some] = np.arange(len(some))
    pick = pa.array(np.maximum(full, 0), mask=full < 0)
    column = lambda values: pa.array([v.tobytes() for v in values], pa.binary()).take(pick)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * BANDS, pa.int32()),
                                     pa.array(band.view(np.int64).ravel())).take(pick)
    return pa.StructArray.from_arrays([pa.array(size.astype(np.int64)), column(keys), lists, column(short)],
                                      fields=list(_SKETCH))


def sketch(text: Column, n: int) -> Column:
    """Size, fingerprint, bands and short signature of a text's set of shingles; all but the size are null if it is empty."""
    @F.arrow_udf("n_shingles long, class_key binary, bands array<long>, signature binary")
    def make(texts: pa.Array) -> pa.Array:
        parts = [_sketch(part, n) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], _SKETCH)

    return make(text)


def _link(ids: np.ndarray, size: np.ndarray, grams: np.ndarray, marks: np.ndarray, percent: int) -> np.ndarray:
    """The smallest id that each set reaches over links between sets with the given similarity."""
    order = np.argsort(ids)
    first = np.cumsum(size) - size
    _, grams = np.unique(grams, return_inverse=True)
    inside = np.zeros(int(grams.max()) + 1, bool)
    share = percent / 100
    least = (share - _SLACK * np.sqrt(share * (1 - share) / marks.shape[1])) * marks.shape[1]
    out, left = np.full(len(ids), -1, np.int64), order
    while len(left):
        root, left = left[0], left[1:]
        out[root], queue = ids[root], [root]
        while queue and len(left):
            at = queue.pop()
            near = (100 * np.minimum(size[left], size[at]) >= percent * np.maximum(size[left], size[at]))
            near[near] = (marks[left[near]] == marks[at]).sum(axis=1) >= least
            if not near.any():
                continue
            own = grams[first[at]:first[at] + size[at]]
            inside[own] = True
            some = left[near]
            count = size[some]
            begin = np.cumsum(count) - count
            both = np.add.reduceat(inside[grams[np.repeat(first[some] - begin, count) + np.arange(int(count.sum()))]]
                                   .astype(np.int64), begin)
            inside[own] = False
            linked = 100 * both >= percent * (size[at] + count - both)
            near[near] = linked
            queue.extend(left[near].tolist())
            out[left[near]] = ids[root]
            left = left[~near]
    return out


def find_links(docs: DataFrame, key: str, text: str, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The classes of equal sets, and links that connect all similar classes.

    The first result has a row for each document with ``n_shingles`` and
    ``first``, the smallest key of its class (null without words). The second
    links classes by these keys: it leads to the same components as all
    similar pairs would.
    """
    spark = docs.sparkSession
    rows = write_and_read(spark, docs.select(docs[key].alias("id"), sketch(docs[text], n).alias("s")).select("id", "s.*"),
                          new_work_dir(spark, "sketches"))
    classes = (rows.where("class_key is not null and id is not null").groupBy("class_key")
               .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    classes = write_and_read(spark, classes, new_work_dir(spark, "classes"))
    # Only classes with copies need to be joined back, and of them only the key.
    firsts = rows.select("id", "n_shingles", "class_key").join(classes.where("copies > 1").select("class_key", "first"),
                                                               "class_key", "left")
    members = firsts.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first", "id")).alias("first"))

    # The first document stands for its class.
    single = rows.join(classes.select("class_key", F.col("first").alias("id")), ["class_key", "id"], "left_semi")
    bands = single.select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    # Both grow with the corpus, so neither is ever sent to all tasks.
    agree = bands.join(shared.select("band", "least").hint("merge"), "band").where("id > least").select("id", "least")
    families = write_and_read(spark, connected_components(agree, "id", "least"), new_work_dir(spark, "families"))

    near = single.select("id", "n_shingles", "signature").join(families, F.col("id") == F.col("node")).select(
        "id", "n_shingles", "signature", "component")
    near = write_and_read(spark, near, new_work_dir(spark, "near"))
    sizes = near.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / F.lit(BLOCK_SHINGLES // 2)).cast("int")
    sizes = sizes.select("component", F.when(F.col("total") <= BLOCK_SHINGLES, 1).otherwise(blocks).alias("blocks"))
    # Each pair of blocks of a large family is compared in a task of its own.
    placed = near.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).select(
        "id", "signature", "component",
        F.explode(F.expr("transform(sequence(0, blocks - 1), k -> struct(least(k, own) as a, greatest(k, own) as b))")).alias("pair"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                grams, first = shingle_sets(part, n)
                packed = [grams[a:b].astype("<u8").tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.record_batch([batch["set_id"].slice(at, len(part)), pa.array(packed, pa.binary())], names=["set_id", "grams"])
                at += len(part)

    needed = docs.select(docs[key].alias("set_id"), docs[text].alias("text")).join(
        near.select(F.col("id").alias("set_id")).hint("merge"), "set_id", "left_semi")
    full = needed.mapInArrow(sets, "set_id long, grams binary").where("length(grams) > 0")

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        packed = table["grams"].to_pylist()
        size = np.array([len(p) // 8 for p in packed], np.int64)
        marks = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
        least = _link(ids, size, np.frombuffer(b"".join(packed), "<u8"), marks, percent)
        linked = least != ids
        return pa.table({"a": pa.array(ids[linked]), "b": pa.array(least[linked])})

    links = (placed.join(full, F.col("id") == F.col("set_id")).select("component", "pair", "id", "signature", "grams")
             .groupBy("component", "pair").applyInArrow(compare, "a long, b long"))
    return members, links


def near_duplicates(docs: DataFrame, key: str, text: str, n: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if they share at least ``percent`` in a hundred of
    their distinct shingles of ``n`` words; one with fewer words has the whole
    text as its only shingle. The result has ``id``, ``n_shingles`` and
    ``component``, the smallest id that links lead to. Documents without words
    are linked with nothing. Ids should be unique long integers: rows that
    share one count as one document, and a row without an id stays alone
    unless its text has copies.
    """
    spark = docs.sparkSession
    members, links = find_links(docs, key, text, n, percent)
    components = write_and_read(spark, connected_components(links, "a", "b"), new_work_dir(spark, "components"))
    return members.join(components, members["first"] == components["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "first", "id").alias("component"))
