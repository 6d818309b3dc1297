"""Selecting documents that read like known good text, by importance resampling.

Two models of hashed one- and two-word sequences and word endings are fitted: one of the text
that is wanted and one of text as it comes. The ratio of the two is a
document's importance weight, and Gumbel noise turns the weights into a
weighted draw without replacement: the k largest noisy weights are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import SPACED, hash_spans, hash_words, slices, split_words, windows

BUCKETS = 1 << 20
# Ratios closer to 1 than this, as logarithms, say nothing about a document.
QUIET = 0.5
# Documents worth of evidence for a ratio of 1 in each bucket.
PRIOR = 3.0
# Steps into which a range of weights is cut to find the k-th largest.
BINS = 1000


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all different one- and two-word sequences and word endings of each row, and the rows.

    A document that repeats itself says no more by it, so each bucket counts once for a row.
    """
    words = split_words(texts, SPACED, lower=True)
    one, row = hash_words(words), words.row
    two, at = windows(one, words.first, 2)
    ending = hash_spans(words.data, np.maximum(words.end - 2, words.start), words.end)
    bucket = (np.concatenate([one, two, ending]) % np.uint64(BUCKETS)).astype(np.int64)
    found = np.unique(np.concatenate([row, row[at], row]) * BUCKETS + bucket)
    return found % BUCKETS, found // BUCKETS


def fit(docs: DataFrame, text: str, wanted: str) -> np.ndarray:
    """The logarithm of each bucket's ratio between wanted and all text.

    ``wanted`` names a boolean column, null where it isn't known. Buckets that the documents hardly have get
    a ratio of 1, as does every bucket if nothing or everything is wanted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good, at = batch["wanted"].fill_null(False).to_numpy(zero_copy_only=False), 0
            for part in slices(batch["text"]):
                bucket, row = _features(part)
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[good[at:at + len(part)][row]], minlength=BUCKETS)
                at += len(part)
        some = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(some), pa.array(total[0][some]), pa.array(total[1][some])],
                              names=["bucket", "seen", "good"])

    found = (docs.select(docs[text].alias("text"), docs[wanted].alias("wanted"))
             .mapInArrow(count, "bucket long, seen long, good long")
             .groupBy("bucket").agg(F.sum("seen").alias("seen"), F.sum("good").alias("good")).toArrow())  # at most BUCKETS
    seen, good = (found[c].to_numpy().astype(float) for c in ("seen", "good"))
    out = np.zeros(BUCKETS, np.float32)
    if good.sum():
        ratio = np.log((good + PRIOR) / (seen * good.sum() / seen.sum() + PRIOR))
        out[found["bucket"].to_numpy()] = np.sign(ratio) * np.maximum(np.abs(ratio) - QUIET, 0)
    return out


def weight(text: Column, model: object) -> Column:
    """The logarithm of a text's importance weight under a broadcast model; 0 without words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            bucket, row = _features(part)
            out.append(np.bincount(row, model.value[bucket], len(part)).astype(float))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key and the seed alone."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(draw))


def largest(docs: DataFrame, value: str, k: int) -> Column:
    """Whether a row is among the ``k`` largest by ``value``; rows equal to the k-th are all taken.

    Each round counts the rows in ``BINS`` steps between two values and goes on
    within the step that has the k-th, so the driver never sees more than a row for
    each step. ``docs`` should be a stored table without nulls in ``value``.
    """
    n, low, high = docs.agg(F.count("*"), F.min(value), F.max(value)).first()
    if k <= 0 or not n:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    above = 0
    # The lowest and the highest value never share a step, so the range shrinks until it is one value.
    while low < high:
        step = F.least(F.floor((F.col(value) - low) / ((high - low) / BINS)), F.lit(BINS))
        counts = (docs.where(F.col(value).between(low, high)).groupBy(step.alias("step"))
                  .agg(F.count("*").alias("rows"), F.min(value).alias("low"), F.max(value).alias("high")))
        for row in sorted(counts.collect(), key=lambda r: -r["step"]):
            if above + row["rows"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["rows"]
    return F.col(value) >= low
