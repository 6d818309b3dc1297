"""Alignment of two tokenizers against a comparison of every pair of tokens. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest

from depotlens.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = [None, "", " ", "a", "a", "Hello there, world!", "  two  spaces\n\nand lines ", "naïve café 中文 \U0001f600 \x00", "▁ mark",
         "<|endoftext|> <s> </s>", "x" * 5_000, "It's 12,345.67 o'clock", "\ttab   　"]


def plain(text: str | None) -> tuple[list, list]:
    """Tokens as (id, start, end) in bytes, by the definitions of both tokenizers."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    text = text or ""
    visible = {c: i for i, c in enumerate(alphabet())}
    first = [(i, bytes(visible[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (first, second)):
        return [], []
    out = []
    for side in (first, second):
        at, spans = 0, []
        for i, token in side:
            spans.append((i, at, at + len(token)))
            at += len(token)
        out.append(spans)
    return tuple(out)


def alphabet() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    out, more = [], 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            out.append(chr(b))
        else:
            out.append(chr(more))
            more += 1
    return out


@pytest.mark.parametrize("block_bytes", [1, 4 << 20])
def test_alignment(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choices("the quick brown-fox jumps over unbelievable lazydogs, again. Été".split(), k=60)) for _ in range(8)]
    rows = [(None if i % 9 == 8 else i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id long, text string, pair string").repartition(3)
    got = alignment.align(docs, "id", "text", (FOLDER / "byte_bpe_50k.json").read_text(), (FOLDER / "piece_bpe_32k.model").read_bytes())
    found = [plain(t) for t in texts]
    links = [[(x, y) for x, s, e in a for y, t, f in b if s < f and t < e] for a, b in found]
    total = Counter(p for some in links for p in some)
    most: dict = {}
    for (_, y), n in total.items():
        most[y] = max(most.get(y, 0), n)
    expected = []
    for (key, _, _), (a, b), some in zip(rows, found, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [(",".join(str(i) for i, s, e in a if low <= s < high), ",".join(str(i) for i, s, e in b if low <= s < high))
                  for low, high in zip([0, *cuts], cuts)]
        expected.append((key, ";".join("|".join(g) for g in groups), len(a), len(b), len(cuts), len(some),
                         sum(total[p] == most[p[1]] for p in some), sum(total[p] for p in some)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert alignment.align(docs, "id", "text", (FOLDER / "byte_bpe_50k.json").read_text(),
                           (FOLDER / "piece_bpe_32k.model").read_bytes()).collect() == []
