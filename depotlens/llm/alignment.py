"""Aligning the tokens that two tokenizers give for the same texts.

Both tokenizers run over whole texts. Where tokens of both end before a token
that begins with a space, the text is cut into windows of a word or so. The
same windows come up again and again, so each is aligned once for every block of
texts and remembered by its token ids. A block is stored with its windows and
how often it links each pair of ids. Those counts are added up over the corpus
and joined back to the blocks, which then add them up for their documents.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import mix, slices
from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read

# How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Text bytes aligned at a time.
BLOCK_BYTES = 2 << 20

_SPACE = 32
# Per document: tokens of both kinds, groups, windows. Then, packed, the windows of all documents, the text and the
# links of each different window, and the linked pairs of ids with their counts.
_BLOCK = ("block long, keys array<{key}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_windows array<long>, "
          "windows binary, texts binary, n_window_links binary, links binary, pairs array<long>, counts array<long>")
_ALIGNED = ("key {key}, groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer: ``encode`` gives the ids of a text, ``tokens`` the bytes of each id."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    sizes: np.ndarray


@lru_cache(maxsize=2)
def byte_level(definition: str) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON definition. A space goes before each text.

    Ids must grow in the order of the merges. Special tokens inside texts are ordinary text.
    """
    import tiktoken

    # Printable bytes stand for themselves, all others for the characters from 256 on.
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(other)}
    parts = json.loads(definition)
    special = {t["content"] for t in parts["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in parts["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return Vocabulary(lambda text: encoding.encode_ordinary(" " + text), tokens, np.array([len(t) for t in tokens]))


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Vocabulary:
    """A SentencePiece tokenizer, which puts the space before each text itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    tokens = [bytes([int(p[3:-1], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in zip(ids, processor.id_to_piece(list(ids)))]
    return Vocabulary(processor.encode, tokens, np.array([len(t) for t in tokens]))


@lru_cache(maxsize=None)
def _written(size: int, mark: str) -> np.ndarray:
    """The ids below ``size`` as text, each with ``mark`` behind it."""
    return np.array([f"{i}{mark}" for i in range(size)], object)


def _describe(ids: list[np.ndarray], closes: list[np.ndarray], last: np.ndarray, sizes: list[int]) -> str:
    """Write the groups of windows: ids of the first tokenizer, a bar, ids of the second. Groups are parted by
    semicolons, windows by line ends. ``closes`` marks the last tokens of groups, ``last`` those of windows."""
    ends = [np.flatnonzero(c) for c in closes]
    out = np.empty(len(ids[0]) + len(ids[1]), object)
    for k, marks in enumerate([(closes[0], "|"), (closes[1], ";")]):
        text = np.where(marks[0], _written(sizes[k], marks[1])[ids[k]], _written(sizes[k], ",")[ids[k]])
        if k:
            text[last] = _written(sizes[k], "\n")[ids[k][last]]
        # Before a token of a group stand all tokens of earlier groups, and for the second side those of the first.
        group = np.cumsum(closes[k]) - closes[k]
        other = np.append(0, ends[1 - k] + 1)[group + k]
        out[np.arange(len(ids[k])) + other] = text
    return "".join(out.tolist())


def _pack(values: np.ndarray) -> bytes:
    """Compress 32-bit numbers byte by byte, as the high bytes of small ones are all alike."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes())


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them, one range after another."""
    before = np.cumsum(size) - size
    return np.repeat(begin - before, size) + np.arange(int(size.sum()))


def align_texts(texts: pa.Array, first: Vocabulary, second: Vocabulary) -> dict:
    """Tokenise a block of texts and align each of its different windows once."""
    both, whole = (first, second), []
    ids: list[list] = [[], []]
    for text in texts.fill_null("").to_pylist():
        data = b" " + text.encode()
        found = [v.encode(text) if text else [] for v in both]
        # Tokens must spell the text, or positions in them would mean nothing.
        if any(b"".join(map(v.tokens.__getitem__, f)) != data for v, f in zip(both, found)):
            found, data = [[], []], b""
        whole.append(data)
        for k in (0, 1):
            ids[k].append(np.array(found[k], np.int64))
    sizes = [np.array([len(x) for x in side], np.int64) for side in ids]
    ids = [np.concatenate(side) if side else np.zeros(0, np.int64) for side in ids]
    end = [np.cumsum(v.sizes[i]) for v, i in zip(both, ids)]
    closes = [np.isin(end[0], end[1]), np.isin(end[1], end[0])]
    # Every text begins with a space, so each one ends a window.
    data = np.frombuffer(b"".join(whole) + b" ", np.uint8)
    anchors = end[0][closes[0] & (data[end[0]] == _SPACE)]
    begin = [np.append(0, np.searchsorted(e, anchors) + 1) for e in end]
    count = [np.diff(b) for b in begin]
    key = np.zeros(len(anchors), np.uint64)
    for k in (0, 1):
        place = np.arange(len(ids[k])) - np.repeat(begin[k][:-1], count[k])
        codes = mix(ids[k].astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32)) + np.uint64(1 << 24))
        key = mix(key + (np.add.reduceat(codes, begin[k][:-1]) if len(codes) else codes))
    _, example, window = np.unique(key, return_index=True, return_inverse=True)
    # Different windows are numbered by where they first occur.
    order = np.argsort(example)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    window, example = number[window], example[order]

    some = [_ranges(begin[k][example], count[k][example]) for k in (0, 1)]
    shown = _describe([ids[k][some[k]] for k in (0, 1)], [closes[k][some[k]] for k in (0, 1)],
                      np.cumsum(count[1][example]) - 1, [len(v.tokens) for v in both])
    # Two tokens overlap in one stretch of bytes, which ends where the first of them ends.
    ends = np.union1d(end[0][some[0]], end[1][some[1]])
    linked = [ids[k][np.searchsorted(end[k], ends)] for k in (0, 1)]
    inside = np.searchsorted(example, np.searchsorted(anchors, ends))
    pairs, links = np.unique(linked[0] << 32 | linked[1], return_inverse=True)
    times = np.bincount(window, minlength=len(example))
    counts = np.bincount(links, weights=times[inside], minlength=len(pairs)).astype(np.int64)

    edge = [np.append(0, np.cumsum(s)) for s in sizes]
    closed = np.append(0, np.cumsum(closes[0]))
    return {"n_a": sizes[0], "n_b": sizes[1], "n_groups": np.diff(closed[edge[0]]),
            "n_windows": np.diff(np.searchsorted(begin[0], edge[0])), "windows": _pack(window), "texts": zstandard.compress(shown.encode()),
            "n_window_links": _pack(np.bincount(inside, minlength=len(example))), "links": _pack(links),
            "pairs": pairs, "counts": counts}


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values`` with the given sizes."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    edge = np.append(0, np.cumsum(sizes, dtype=np.int64))
    return total[edge[1:]] - total[edge[:-1]]


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what the corpus says of each link for every document of each block."""
    for batch in batches:
        for row in range(len(batch)):
            block = {name: batch[name][row] for name in batch.schema.names}
            own = {n: block[n].values.to_numpy() for n in ("n_a", "n_b", "n_groups", "n_windows")}
            raw = {n: _unpack(block[n].as_py()) for n in ("windows", "n_window_links", "links")}
            known = block["known"].values  # in the order of the block's pairs; null without any
            sums = {}
            for name in ("count", "best"):
                value = known.field(name).cast(pa.int64()).to_numpy() if known is not None else np.zeros(0, np.int64)
                in_window = _sums(value[raw["links"]], raw["n_window_links"])
                sums[name] = _sums(in_window[raw["windows"]], own["n_windows"])
            texts = zstandard.decompress(block["texts"].as_py()).decode().split("\n")
            edge = np.append(0, np.cumsum(own["n_windows"])).tolist()
            number = raw["windows"].tolist()
            groups = [";".join(map(texts.__getitem__, number[a:b])) for a, b in zip(edge, edge[1:])]
            yield pa.record_batch(
                [block["keys"].values, pa.array(groups, pa.string()), *(pa.array(own[n]) for n in ("n_a", "n_b", "n_groups")),
                 pa.array(own["n_a"] + own["n_b"] - own["n_groups"]), pa.array(sums["best"]), pa.array(sums["count"])],
                names=["key", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"])


def align_blocks(docs: DataFrame, key: str, text: str, byte_definition: str, piece_model: bytes) -> DataFrame:
    """Tokenise and align all documents, and store them in blocks of a few megabytes of text."""
    spark = docs.sparkSession
    given = spark.sparkContext.broadcast((byte_definition, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        first, second = byte_level(given.value[0]), pieces(given.value[1])
        for batch in batches:
            at = 0
            for part in slices(batch.column(1), BLOCK_BYTES):
                found = align_texts(part, first, second)
                lists = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                packed = lambda name: pa.array([found[name]], pa.binary())
                yield pa.record_batch(
                    [pa.array([number]), lists(batch.column(0).slice(at, len(part))),
                     *(lists(pa.array(found[n], pa.int64())) for n in ("n_a", "n_b", "n_groups", "n_windows")),
                     packed("windows"), packed("texts"), packed("n_window_links"), packed("links"),
                     *(lists(pa.array(found[n], pa.int64())) for n in ("pairs", "counts"))],
                    names=[c.split()[0] for c in _BLOCK.split(", ")])
                number, at = number + 1, at + len(part)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return write_and_read(spark, rows.mapInArrow(align, _BLOCK.format(key=kind)), new_work_dir(spark, "aligned"))


def link_counts(blocks: DataFrame) -> DataFrame:
    """How many links of the corpus hold each ``pair`` (first id times 2^32 plus second), and whether no other
    pair of the second id has more."""
    seen = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    total = seen.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("count"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = total.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return total.join(most, second == F.col("second")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align(docs: DataFrame, key: str, text: str, byte_definition: str, piece_model: bytes) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece tokenizer in every document.

    Returns for each row of ``docs`` its ``key`` and the aligned ``groups``, like
    ``a1,a2|b1;a3|b2,b3``: ids between positions where tokens of both end. Tokens
    that share bytes are linked; ``count_sum`` adds up over all links how many
    links of the corpus hold the same pair of ids, and ``n_best`` counts those of
    which the second id has no more frequent partner. Texts that are null, empty
    or not spelt by their tokens have no groups and zeros. Keys may be null or
    repeat; other columns play no part.
    """
    blocks = align_blocks(docs, key, text, byte_definition, piece_model)
    # One row for each different pair of a block.
    asked = blocks.select("block", F.explode("pairs").alias("pair"))
    known = (asked.join(link_counts(blocks), "pair").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("known")))
    kind = docs.schema[key].dataType.simpleString()
    return blocks.drop("pairs", "counts").join(known, "block", "left").mapInArrow(_per_document, _ALIGNED.format(key=kind))
