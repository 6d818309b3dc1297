"""Personal data against plain regular expressions. All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from depotlens.llm import personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]
ODD = [None, "", "a@b.com_x@y.org z@@q.c a@b@c.d.e", "1.2.3.4.5.6.7.8 1.2.3 999.1.1.1 0000.01.1.255", "+1 (((( 2 +12345678901234567 +1 23456789-",
       "4111 1111 1111 1111-4 41111111 1 1 1 1 1 1 1 1", "é@é.com 中a@b-c.d-e.", "\U0001f600 4111111111111111,4111-1111-1111-1111",
       "a" * 50_000, "1.2.3.4 " * 300, "1 " * 30_000, "+" + "1 " * 20_000, "x@a" + ".b" * 30_000]


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else 2 * int(c) - 9 * (c > "4") for i, c in enumerate(reversed(digits))) % 10 == 0


def plain(text: str | None) -> list[tuple[int, int, int]]:
    out = []
    for kind, pattern in enumerate(PATTERNS):
        # Without an @ the first pattern takes a time that grows with the square of the text.
        for m in re.finditer(pattern, text or "") if kind or "@" in (text or "") else ():
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 1 and all(int(p) <= 255 for p in m.group().split(".")) or kind == 2 and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == 3 and 9 <= len(digits) <= 15 or kind == 0):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def card(rng: random.Random) -> str:
    head = "4" + "".join(rng.choices("0123456789", k=14))
    return next(head + d for d in "0123456789" if luhn(head + d))


def test_sure_spans(spark):
    rng = random.Random(2)
    pieces = ["a.b@c.de", "1.2.3.4", "+1 (269) 555-3296", "word", " ", "-", ".", "12", "300.1.1.1", "é"]
    texts = ODD + ["".join(rng.choice(pieces) if rng.random() < 0.9 else card(rng) for _ in range(rng.randrange(20))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    for r in rows.select("i", personal_data.sure_spans(F.coalesce("text", F.lit(""))).alias("s")).collect():
        assert [tuple(s) for s in r.s] == plain(texts[r.i]), texts[r.i][:200]


def test_trees_find_other_ways_of_writing(spark):
    rng = random.Random(7)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = []
    for _ in range(400):
        texts.append(f"Words {digits(2)}ab@mail{digits(1)}.example.com and {rng.randrange(1, 255)}.7.{rng.randrange(255)}.9 here {card(rng)} "
                     f"then +1 ({digits(3)}) 555-{digits(4)} end. Key a{digits(13)}f, order {digits(11)}x.")
    new = ["Ask (456) 555-2186 now", "ann [at] mail.example.org, please", "ann at mail dot example dot org", "4111.1111.1111.1111 is mine",
           "Both +1 (269) 555-3296 4111111111111111 in a row"]
    clean = ["On 2024-01-15 10:30 we sold 1,234,567,890 at 12:30:45.", "Look at this. Then at that.", "Key a1234567890123f", "v1.2.3"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, *new, *clean, None, ""])], "id long, text string, sure string")
    found = {r.doc.id: r for r in personal_data.find_spans(docs, "text").collect()}
    shown = lambda i, text: [text[s.start:s.end] for s in found[i].spans]
    assert [shown(400 + k, t) for k, t in enumerate(new)] == [
        ["(456) 555-2186"], ["ann [at] mail.example.org"], ["ann at mail dot example dot org"], ["4111.1111.1111.1111"],
        ["+1 (269) 555-3296", "4111111111111111"]]
    assert not any(found[405 + k].spans for k in range(len(clean) + 2))
    assert all(set(r.sure) <= set(r.spans) for r in found.values())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a@b.cd"), (None, None)], "id long, text string")
    rows = personal_data.find_spans(docs, "text").select("doc.id", personal_data.describe(F.col("spans")).alias("s")).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, "email:0:6"), (None, "")]
    assert personal_data.find_spans(docs.limit(0), "text").collect() == []


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    # Made-up numbers: more than any sample would hold.
    docs = spark.range(30_000).select(F.format_string("call +1 555 %07d or 555 %07d", "id", F.col("id") + 1_000_000).alias("text"))
    found = docs.select(personal_data.sure_spans(F.col("text")).alias("sure"), personal_data.proposals(F.col("text")).alias("proposals"))
    tables, store = [], personal_data.write_and_read
    monkeypatch.setattr(personal_data, "write_and_read", lambda *args: tables.append(store(*args)) or tables[-1])
    personal_data.fit(found)
    assert tables[0].agg(F.sum("times")).first()[0] >= 30_000
    assert tables[0].count() < 100
