"""Finding benchmark passages in documents with an FM-index per slice of text.

The words of a slice form one long text. Its Burrows-Wheeler transform, kept
as a wavelet tree, answers how often a phrase occurs by stepping backwards
through the phrase's words; sampled suffix positions then tell where.

A phrase can only occur where enough of its words follow one another. Words
that no phrase has, and runs of known words shorter than the shortest phrase,
are left out of the index, which keeps it small without losing an occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import ALPHANUMERIC, hash_words, slices, split_words

SAMPLE_EVERY = 8
# Benchmark text in one block; its phrases take about 4 times as much memory.
BLOCK_BYTES = 8 << 20
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.list_(pa.int64())))])


@dataclass
class Phrases:
    """Phrases as places in the items' words, which are symbols from 1 on; phrases that overlap share them."""

    words: np.ndarray
    symbols: np.ndarray
    begin: np.ndarray
    sizes: np.ndarray
    item: np.ndarray
    names: list


def phrases_of(names: list, texts: list, longest: int) -> Phrases:
    """All runs of ``longest`` words of each text; a text with fewer words is one phrase."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    hashes = hash_words(words)
    known = np.unique(hashes)
    symbol = (np.searchsorted(known, hashes) + 1).astype(np.int32)
    counts = words.counts
    runs = np.where(counts == 0, 0, np.maximum(counts - longest + 1, 1))
    item = np.repeat(np.arange(len(counts)), runs)
    begin = words.first[item] + np.arange(int(runs.sum())) - np.repeat(np.cumsum(runs) - runs, runs)
    small = lambda values: values.astype(np.int32)
    return Phrases(known, symbol, small(begin), small(np.minimum(counts[item], longest)), small(item), names)


class FmIndex:
    """An index of a sequence of symbols."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        n = len(text)
        # Order the suffixes by their first symbol, then by twice as many each time.
        _, rank = np.unique(text, return_inverse=True)
        reach = 1
        while rank.max() < n - 1:
            after = np.zeros(n, np.int64)
            after[:-reach] = rank[reach:] + 1
            _, rank = np.unique(rank * np.int64(n + 1) + after, return_inverse=True)
            reach *= 2
        suffix = np.argsort(rank)
        before = text[suffix - 1]
        self.n = n
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.marked = np.concatenate([[0], np.cumsum(suffix % SAMPLE_EVERY == 0)])
        self.samples = suffix[suffix % SAMPLE_EVERY == 0]
        # The wavelet tree: on each level, the zeros up to each place of one bit of the symbols.
        self.levels = []
        for bit in range(max(1, int(text.max()).bit_length()) - 1, -1, -1):
            one = (before >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~one)])
            self.levels.append((bit, zeros))
            before = np.concatenate([before[~one], before[one]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol comes among the first ``upto`` of the transform."""
        begin, end = np.zeros_like(upto), upto.copy()
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            total = zeros[-1]
            begin, end = (np.where(one, total + x - zeros[x], zeros[x]) for x in (begin, end))
        return end - begin

    def symbol_at(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return out

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with each phrase."""
        end = phrases.begin + phrases.sizes - 1
        last = phrases.symbols[end]
        last[last >= len(self.smaller) - 1] = 0  # beyond the text's symbols; 0 is in no phrase
        low, high = self.smaller[last], np.where(last > 0, self.smaller[last + 1], self.smaller[last])
        for k in range(1, int(phrases.sizes.max())):
            alive = np.flatnonzero((k < phrases.sizes) & (low < high))
            symbol = phrases.symbols[end[alive] - k]
            ok = symbol < len(self.smaller) - 1
            high[alive[~ok]] = low[alive[~ok]]
            alive, symbol = alive[ok], symbol[ok]
            low[alive], high[alive] = (self.smaller[symbol] + self.rank(symbol, x[alive]) for x in (low, high))
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes begin: step back to the next sampled one."""
        at, out = at.copy(), np.zeros(len(at), np.int64)
        left = np.arange(len(at))
        steps = 0
        while len(left):
            here = at[left]
            sampled = self.marked[here + 1] > self.marked[here]
            out[left[sampled]] = self.samples[self.marked[here[sampled]]] + steps
            left = left[~sampled]
            symbol = self.symbol_at(at[left])
            at[left] = self.smaller[symbol] + self.rank(symbol, at[left])
            steps += 1
        return out


def _spread(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``begin``."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def _search(texts: pa.Array, phrases: Phrases) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    n, total = len(texts), len(words.start)
    hit, found_row, found_item = np.zeros(total + 1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(phrases.sizes) and total:
        hashes = hash_words(words)
        symbol = np.searchsorted(phrases.words, hashes)
        symbol[symbol == len(phrases.words)] = 0
        known = phrases.words[symbol] == hashes
        row = words.row
        fresh = known & np.append(True, ~known[:-1] | (row[1:] != row[:-1]))
        begin = np.flatnonzero(fresh)
        run = np.cumsum(fresh)[known] - 1
        size = np.bincount(run, minlength=len(begin))
        enough = size >= phrases.sizes.min()
        begin, size = begin[enough], size[enough]
        if len(begin):
            # The runs one after another, each behind a 0.
            place = _spread(begin - 1, size + 1)
            edge = np.cumsum(size + 1) - size - 1
            text = symbol[place] + 1
            text[edge] = 0
            index = FmIndex(text)
            low, high = index.search(phrases)
            which = np.repeat(np.arange(len(low)), high - low)
            at = place[index.locate(_spread(low, high - low))]
            np.add.at(hit, at, 1)
            np.add.at(hit, at + phrases.sizes[which], -1)
            pairs = np.unique(row[at] * np.int64(len(phrases.names)) + phrases.item[which])
            found_row, found_item = pairs // len(phrases.names), pairs % len(phrases.names)
    inside = np.cumsum(hit[:-1]) > 0
    first = words.first
    n_hit = np.diff(np.concatenate([[0], np.cumsum(inside)])[first])
    begins, ends = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
    begins[first], ends[first] = True, True
    begins[1:-1] |= ~inside[:-1]
    ends[1:-1] |= ~inside[1:]
    edge, close = np.flatnonzero(inside & begins[:-1]), np.flatnonzero(inside & ends[1:])
    spans = [[] for _ in range(n)]
    for a, b in zip(edge.tolist(), close.tolist()):
        r = int(np.searchsorted(first, a, "right")) - 1
        spans[r].append([int(words.start[a] - words.rows[r]), int(words.end[b] - words.rows[r])])
    items: list[list] = [[] for _ in range(n)]
    for r, i in zip(found_row.tolist(), found_item.tolist()):
        items[r].append(phrases.names[i])
    return pa.StructArray.from_arrays(
        [pa.array(words.counts.astype(np.int64)), pa.array(n_hit.astype(np.int64)),
         pa.array([sorted({x for x in v if x is not None}) for v in items], FOUND[2].type), pa.array(spans, FOUND[3].type)],
        fields=list(FOUND))


def find_phrases(text: Column, phrases: object) -> Column:
    """What a text shares with broadcast ``phrases``.

    The struct has the number of words, the number inside any occurrence, the
    names of the items that occur, and the merged spans of the occurrences as
    pairs of byte offsets. A null text has no words.
    """
    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<array<long>>")
    def find(texts: pa.Array) -> pa.Array:
        parts = [_search(part, phrases.value) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    return find(text)


def benchmark_phrases(benchmark: DataFrame, item: str, text: str, longest: int) -> list:
    """The benchmark as broadcast phrases, in blocks that are small whatever the size of the benchmark."""
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    named = benchmark.select(benchmark[item].cast("string").alias("name"), benchmark[text].alias("text"))
    out = []
    for k in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == k).collect()  # about BLOCK_BYTES
        out.append(benchmark.sparkSession.sparkContext.broadcast(
            phrases_of([r["name"] for r in rows], [r["text"] for r in rows], longest)))
    return out


def find_benchmark(docs: DataFrame, text: str, benchmark: DataFrame, item: str, passage: str, longest: int = 13) -> DataFrame:
    """Add to ``docs`` the struct ``found`` of ``find_phrases``, over all items of the benchmark.

    Items occur by runs of ``longest`` words, shorter items as a whole. Items
    without an id count as hits but aren't named; repeated items count once.
    Spans of different blocks of a large benchmark are merged.
    """
    blocks = [find_phrases(docs[text], p) for p in benchmark_phrases(benchmark, item, passage, longest)]
    if len(blocks) == 1:
        return docs.select("*", blocks[0].alias("found"))
    return docs.select("*", merge_found(docs[text], F.array(*blocks)).alias("found"))


def merge_found(text: Column, found: Column) -> Column:
    @F.arrow_udf("n_words long, n_hit long, items array<string>, spans array<array<long>>")
    def merge(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, blocks in zip(texts, found.to_pylist()):
            spans: list[list[int]] = []
            for a, b in sorted(s for x in blocks for s in x["spans"]):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            raw = (text.as_py() or "").encode()
            inside = pa.array([raw[a:b].decode() for a, b in spans], pa.string())
            out.append({"n_words": blocks[0]["n_words"], "n_hit": int(split_words(inside, ALPHANUMERIC).counts.sum()),
                        "items": sorted({i for x in blocks for i in x["items"]}), "spans": spans})
        return pa.array(out, FOUND)

    return merge(text, found)


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
