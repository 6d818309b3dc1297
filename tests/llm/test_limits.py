"""Cases that only large inputs bring about by themselves. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from depotlens.llm import decontamination, importance, tokens


def test_keys_with_one_hash_are_both_found():
    n = 500
    hashes = np.random.default_rng(1).integers(1, 1 << 62, n)
    hashes[7] = hashes[400] = hashes[401] = hashes[3]
    table = pa.table({"bucket": np.zeros(n, np.int64), "key_hash": hashes, "fingerprint": np.arange(n, dtype=np.int32),
                      "part": np.zeros(n, np.int32), "file": ["f"] * n, "at": np.arange(n), "n_tokens": np.ones(n, np.int64)})
    index = tokens._build(table)
    keys = table.select(["key_hash", "fingerprint"]).append_column("row", table["at"])
    found = tokens._find(keys, index)
    assert found["row"].to_pylist() == found["at"].to_pylist() == list(range(n))
    twins = tokens._build(table.take([3, 7]))
    assert tokens._find(keys.take([3, 4, 7]), twins)["at"].to_pylist() == [3, 7]


@pytest.mark.parametrize("k", [0, 1, 2, 17, 300, 1_999, 2_000, 5_000])
def test_the_largest_equal_a_sort(spark, k):
    rng = random.Random(k)
    values = [rng.choice([rng.gauss(0, 1), 0.25, 1e9 * rng.random(), -3.0]) for _ in range(2_000)]
    docs = spark.createDataFrame([(v,) for v in values], "v double")
    got = sorted((r.v for r in docs.where(importance.largest(docs, "v", k)).collect()), reverse=True)
    least = sorted(values, reverse=True)[min(k, len(values)) - 1] if k else float("inf")
    assert got == sorted((v for v in values if v >= least), reverse=True)


def test_phrases_take_little_more_than_their_words():
    rng = random.Random(3)
    items = [" ".join(f"w{rng.randrange(5_000)}" for _ in range(200)) for _ in range(500)]
    phrases = decontamination.phrases_of(list(map(str, range(500))), items, 13)
    size = sum(a.nbytes for a in (phrases.words, phrases.symbols, phrases.begin, phrases.sizes, phrases.item))
    assert size < 4 * sum(map(len, items))
    text = " ".join(items[7].split()[50:70])
    found = decontamination._search(pa.array([text, "w1 w2"]), phrases).to_pylist()
    assert (found[0]["n_hit"], found[0]["items"], found[1]["n_hit"]) == (20, ["7"], 0)
