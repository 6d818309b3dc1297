"""The corpus operators against plain Python on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
import zlib
from collections import defaultdict
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depotlens.llm import (decontamination, extraction, importance, jobs, mixing, near_duplicates, quality, sharding,
                           tokens, urls)
from depotlens.llm.components import connected_components
from depotlens.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", "  \n", "one", "one", "a b c", "x" * 30_000, "é ü 中文 \U0001f600", "w " * 9_000]


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(5)
    out = [*ODD]
    for _ in range(12):
        base = sentence(rng, rng.randrange(60, 160)).split()
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy))
    return out


@pytest.fixture(scope="module")
def root(spark, texts) -> str:
    """A folder with documents, also some without a source, a benchmark and labels."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    long = next(t for t in texts if t and len(t.split()) > 100)
    spark.createDataFrame([(1, " ".join(long.split()[20:50])), (2, None), (None, "a b c"), (3, "")], "item_id long, text string"
                          ).write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize("job", [jobs.mix_sources, jobs.find_near_duplicates, jobs.find_benchmark_text, jobs.tokenize,
                                 jobs.select_by_importance, jobs.extract_pages, jobs.judge_urls, jobs.score_texts,
                                 jobs.judge_quality, jobs.deal_to_shards, corpus_pipeline.run], ids=lambda j: j.__name__)
def test_empty_tables(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_near_duplicates(spark, root, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in jobs.find_near_duplicates(spark, root).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_large_families_are_compared_in_blocks(spark, root, monkeypatch):
    whole = {tuple(r) for r in jobs.find_near_duplicates(spark, root).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    assert {tuple(r) for r in jobs.find_near_duplicates(spark, root).collect()} == whole


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(None, 4), (5, 5), *((k, k + 1) for k in range(400, 460))]
    group = {x: x for pair in links if None not in pair and pair[0] != pair[1] for x in pair}
    for _ in range(100):
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == group and len(got) == len(group)


def test_benchmark_passages():
    for seed in range(60):
        rng = random.Random(seed)
        words = "a b c d".split() if seed % 2 else [chr(97 + i) for i in range(20)]
        items = [" ".join(rng.choices(words, k=rng.randrange(8))) for _ in range(4)]
        docs = [" ".join(rng.choices([*words, "zz"], k=rng.randrange(40))) for _ in range(4)] + [None, ""]
        found = decontamination._search(pa.array(docs), decontamination.phrases_of(list("0123"), items, 3)).to_pylist()
        for text, got in zip(docs, found):
            w, hit, seen = (text or "").split(), set(), set()
            for k, item in enumerate(x.split() for x in items):
                for run in [item] if 0 < len(item) < 3 else [item[j:j + 3] for j in range(len(item) - 2)] if item else []:
                    for at in range(len(w) - len(run) + 1):
                        if w[at:at + len(run)] == run:
                            hit |= set(range(at, at + len(run)))
                            seen.add(str(k))
            assert (got["n_words"], got["n_hit"], got["items"]) == (len(w), len(hit), sorted(seen))


def test_benchmark_in_blocks(spark, root, monkeypatch):
    whole = {tuple(r) for r in jobs.find_benchmark_text(spark, root).collect()}
    assert any(r[-1] for r in whole)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    assert {tuple(r) for r in jobs.find_benchmark_text(spark, root).collect()} == whole


def test_mix(spark, root):
    rows = jobs.mix_sources(spark, root).collect()
    sums, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        sums[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
    targets = {r.source: r.target for r in rows}
    assert round(sum(targets.values())) == sum(r.size for r in rows)
    # Documents are taken whole, and one here has more words than all others of its source.
    assert all(abs(sums[s] - t) <= largest[s] / 2 for s, t in targets.items())
    assert {tuple(r) for r in jobs.mix_sources(spark, root).collect()} == {tuple(r) for r in rows}


def test_overlapping_sources_share_their_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TAIL_ROWS", 20)
    rows = [(i, 10, ["a", "b"] if i % 2 else ["a"]) for i in range(2_000)] + [(None, 5, None)]
    items = spark.createDataFrame(rows, "id long, size long, sources array<string>")
    mix = mixing.Mix(items, "id", "size", "sources", {"a": 9_000, "b": 12_000})
    assert mixing.route({"p": (10, ["a"]), "q": (10, ["a", "b"])}, {"a": 10, "b": 10}, 3) == {
        ("p", "a"): 10, ("q", "a"): 0, ("q", "b"): 10}
    got = mix.apply(items, items["sources"], "copies").agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    assert abs(got - 21_000) <= 20


def test_sources_with_very_long_documents_meet_their_targets(spark):
    """Short documents fill what long ones leave open, whichever ids the long ones have."""
    for shift in range(3):
        rows = [(7 * i + shift, 10 + i % 9, ["a"]) for i in range(1_500)]
        whole = sum(r[1] for r in rows)
        rows += [(-1 - shift, whole, ["a"]), (-9 - shift, whole // 3, ["a"]), (-20 - shift, whole // 50, ["a"])]
        items = spark.createDataFrame(rows, "id long, size long, sources array<string>")
        total = sum(r[1] for r in rows)
        for target in (total // 5, round(total * 0.7), round(total * 1.9)):
            mix = mixing.Mix(items, "id", "size", "sources", {"a": target}, seed=shift)
            got = mix.apply(items, items["sources"], "copies").agg(F.sum(F.col("copies") * F.col("size")), F.max("copies")).first()
            assert abs(got[0] - target) <= 9 and got[1] <= 3


def test_tokens_round_trip(spark, root, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in jobs.tokenize(spark, root).collect()}
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_token_index_with_repeated_and_unknown_keys(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b c"), (None, "d"), (2, None)], "k long, text string")
    folder = new_work_dir(spark, "test")
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    index = tokens.write_tokens(docs, "k", "text", definition, 1, folder, by_word=True)
    asked = spark.createDataFrame([(1,), (1,), (None,), (2,), (77,)], "k long")
    got = tokens.read_tokens(tokens.find_tokens(index, asked), folder).collect()
    assert sorted((r.key or 0, r.n_tokens) for r in got) == [(0, 2), (1, 2), (1, 3), (2, 1)]


def test_shards(spark, root, texts):
    rows = jobs.deal_to_shards(spark, root).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    moved = np.mean(sharding.jump(np.arange(50_000), 8) != sharding.jump(np.arange(50_000), 9))
    assert abs(moved - 1 / 9) < 0.01


def test_text_scores(spark, root, texts):
    got = {r.doc_id: r for r in jobs.score_texts(spark, root).collect()}
    count, train = defaultdict(int), [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 7 != 2]
    for i in train:
        for w in [*(texts[i] or "").lower().split(), None]:
            count[w] += 1
    total = sum(count.values())
    for i, t in enumerate(texts):
        words = [*(t or "").lower().split(), None]
        base = sum(log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in count for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].held_out == (i not in train) and got[i].score < 0


def test_quality_measures(spark, root, texts):
    for r in jobs.judge_quality(spark, root).collect():
        text = texts[r.doc_id] or ""
        words = text.split()
        windows = defaultdict(list)
        for k in range(len(words) - 2):
            windows[tuple(words[k:k + 3])].append(k)
        repeated = len({k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)})
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert r.base_failed == (len(words) < 50 or 2 * repeated > len(words)) and not (r.base_failed and r.kept)


def test_main_text():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><header>Site</header>"
            "<div class='cookie-notice'>We use cookies and ask you to accept them all before you read on.</div>"
            "<article><h1>A &amp; B</h1><p>First  <b>long</b> paragraph,<br>with words." + " More text." * 20 + "<p>Short."
            "<div class=ad>Buy now</div><p>Last one, which also has a few more words to read.</article>"
            "<section id=comments><p>" + "I disagree with all of this. " * 9 + "</section><form>Name <input></form>"
            "<aside>Related stories</aside><script>var t='</p>';</script><footer>&copy; Site</footer>")
    assert extraction.extract(page) == ("A & B First long paragraph, with words." + " More text." * 20
                                        + " Short. Last one, which also has a few more words to read.")
    assert extraction.extract("") == "" and isinstance(extraction.extract("<p <<a href='x>&#0;</"), str)


def test_articles_survive_the_layout_around_them():
    text = "A long enough paragraph of an article to read. " * 9
    plain = " ".join([text.strip()] * 6)
    body = f"<p>{text}" * 6
    for name in ("no-sidebar", "comments-open", "with-banner", "has-sidebar right-sidebar"):
        for page in (f"<body class='{name}'><article>{body}</article></body>", f"<body><div class='{name}'><article>{body}</article></div></body>",
                     f"<body><article class='post {name}'>{body}</article></body>"):
            assert extraction.extract(page) == plain, page[:60]
    assert extraction.extract(f"<body><form action=/><input type=hidden><article>{body}</article><input name=q></form>") == plain
    assert extraction.extract("<body>" + f"<p>{text}</p><div class=ad>Buy this now</div>" * 6 + "</body>") == plain
    assert extraction.extract(f"<body><article><header><h1>Title here</h1></header>{body}</article>") == f"Title here {plain}"
    assert extraction.extract(f"<body><article>{body}</article><div class='comments'><p>{text}</div><form>Your name <input></form>") == plain


def test_skipped_elements_end_where_they_end():
    text = "A long enough paragraph of an article to read. " * 5
    for tag in ("<svg width='1'/>", "<math/>", "<button>", "<select>", "<object>", "<noscript>", "<svg><svg>x</svg>y</svg>",
                "<object>x<object>y</object>z</object>"):
        for after in ("", "<button>Go</button><svg><path/></svg>"):
            assert extraction.extract(f"<article>{tag}<p>{text}</article>{after}") == text.strip(), tag
    assert extraction.extract(f"<article><p>{text}</article><script>var a = 1; <p>{text}") == text.strip()


def test_url_rules_and_templates(spark):
    cases = {"http://a.example.org/en/12?x=/es/": "example.org/en/1", "http://EXAMPLE.org/es/": "example.org/es/",
             "https://x.org/": "org/", "https://x.org": None, "http://borg/": None, "http://x.com/de/a": "com/de/", "x.org/": None, None: None}
    host, path = urls.split_url(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", urls.match_rule(host, path, jobs.URL_RULES).alias("r"))
    assert {r.url: r.r and r.r.rule for r in rows.collect()} == cases
    pages = [("h", f"/shop/{i}", 1 if i % 10 else 0) for i in range(60)] + [("h", f"/news/{i}", 0) for i in range(60)] + [
        ("h", "/shop/new", None), (None, None, None)]
    got = urls.reject_templates(spark.createDataFrame(pages, "host string, path string, bad int"), "host", "path", "bad")
    assert {(r.template, r.rejected) for r in got.select("template", "rejected").distinct().collect()} == {
        ("/shop/*", True), ("/news/*", False), ("", False)}


def test_even_sections_are_judged_by_their_own_pages(spark):
    pages = [("h", f"/s{k}/{i}", int(k == 7)) for k in range(40) for i in range(30)]
    got = urls.reject_templates(spark.createDataFrame(pages, "host string, path string, bad int"), "host", "path", "bad")
    assert {r.template for r in got.where("rejected").collect()} == {"/s7/*"}
    assert got.count() == len(pages)


def test_templates_differ_at_any_depth(spark):
    pages = [("h", f"/a/b/c/d/e/{name}/{i}", int(name == "casino")) for name in ("news", "casino") for i in range(30)]
    pages += [("h", "/x" * 300, None), ("h", "/a/b", 0)]
    got = urls.reject_templates(spark.createDataFrame(pages, "host string, path string, bad int"), "host", "path", "bad")
    assert {r.template for r in got.where("rejected").collect()} == {"/a/b/c/d/e/casino/*"}
    assert got.count() == len(pages)


def test_branches_unlike_the_rest_of_their_host_stand_alone(spark):
    pages = [("h", f"/s{k}/{i}", i % 2 if i < 8 else None) for k in range(10) for i in range(20)]
    pages += [("h", f"/casino/{i}", 1 if i < 8 else None) for i in range(20)]
    # A crawler caught in a loop.
    pages += [("h", "/next/back" * 500 + f"/{i}", 0) for i in range(12)]
    got = urls.reject_templates(spark.createDataFrame(pages, "host string, path string, bad int"), "host", "path", "bad")
    assert {r.template for r in got.where("rejected").collect()} == {"/casino/*"}
    assert "/next/back/*" in {r.template for r in got.select("template").distinct().collect()}


def test_importance_and_largest(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 40) + (" awful words here" if i % 4 == 0 else ""), i % 4 != 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "id long, text string, good boolean")
    model = spark.sparkContext.broadcast(importance.fit(docs, "text", "good"))
    weighed = {r.id: r.w for r in docs.select("id", importance.weight(F.col("text"), model).alias("w")).collect()}
    assert max(w for i, w in weighed.items() if i % 4 == 0) < min(w for i, w in weighed.items() if i % 4)
    values = spark.range(5_000).select(
        F.xxhash64("id").cast("double").alias("v"))
    assert [values.where(importance.largest(values, "v", k)).count() for k in (0, 1, 700, 5_000)] == [0, 1, 700, 5_000]


def test_good_text_is_compared_with_all_documents(spark):
    rng = random.Random(2)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(i, sentence(rng, 40) + (" careful work" if i % 2 else " awful stuff")) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    # Only good documents have labels.
    spark.createDataFrame([(i, 1, 0) for i in range(1, 200, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    weights = {r.doc_id: r.log_weight for r in jobs.select_by_importance(spark, folder).collect()}
    assert max(w for i, w in weights.items() if i % 2 == 0) < min(w for i, w in weights.items() if i % 2)


def test_votes_find_bad_rules():
    votes = np.array([[1, 1, 1], [-1, -1, 1], [1, 1, -1], [-1, -1, -1]])
    odds, adds = quality.estimate(votes, np.array([400.0, 100.0, 400.0, 100.0]))
    assert adds[0][2] > 1 > abs(adds[2][2])


def test_near_copies_from_four_fifths_on_are_dropped(spark, root):
    words = [f"w{k}" for k in range(104)]
    # 100 shingles each, of which 90 are shared: 90 of 110 are 82 %.
    texts = [" ".join(words), " ".join(words[:94] + [f"v{k}" for k in range(10)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.stages.keep_one_of_each(spark, docs, root).collect()] == [0]
    assert near_duplicates.near_duplicates(docs, "doc_id", "text").where("component = 0").count() == 2


def test_documents_without_an_id_of_their_own_stay(spark, root):
    rng = random.Random(8)
    good = [sentence(rng, 120) for _ in range(6)]
    rows = [(None, good[0]), (None, good[1]), (4, good[2]), (4, good[3]), (None, good[4]), (9, good[4]), (7, good[4]), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.stages.keep_one_of_each(spark, docs, root).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in docs.collect() if r.text != good[4] or r.doc_id == 7)
    # Among documents without an id only the bad ones go.
    assert {r.text for r in corpus_pipeline.stages.keep_good(spark, docs, root).collect()} == set(good[:5])


def test_documents_without_an_id_are_mixed_one_by_one(spark, root):
    rows = [(None if i % 10 < 7 else i, sentence(random.Random(i), 50), "s", i) for i in range(1_000)] + [(None, "a b", "t", -1)] * 900
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times long")
    taken = corpus_pipeline.stages.mix(spark, docs, root)
    assert taken.columns == docs.columns
    kept = [r.times for r in taken.where("source = 's'").distinct().collect()]
    without = sum(i % 10 < 7 for i in kept)
    assert 0 < without < 700 or len(kept) == 1_000
    assert abs(without / len(kept) - 0.7) < 0.08


def test_pipeline_stages(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.count()
    assert corpus_pipeline.run(spark, root).count() == docs.count()
