"""The corpus jobs over stored tables, each a thin use of one operator.

Every job takes the session and the folder that holds the tables, processes
all rows with whole texts, and returns one row per document or page.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import (alignment, conversations, decontamination, extraction, importance, mixing, near_duplicates, personal_data,
                           quality, sharding, suffix_tree, tokens, urls)
from depotlens.llm.words import count_words
from depotlens.session import new_work_dir
from depotlens.sources.tables import table_path, write_and_read


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document's text and whether it is worth keeping.

    Documents of fewer than 50 words, or with more than half of their words in
    repeated three-word windows, always go; the rules' vote decides on others.
    """
    return quality_rows(spark.read.parquet(table_path(root, "documents")))


def quality_rows(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The measures and the verdict for each row of ``docs``, beside its column ``key``."""
    spark = docs.sparkSession
    measured = write_and_read(spark, docs.select(key, quality.measures(F.col("text")).alias("m")),
                              new_work_dir(spark, "quality"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    probability = quality.quality_probability(measured, "m")
    return (measured.withColumns({"base_failed": failed, "quality_probability": probability})
            .select(key, "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.col("quality_probability") >= 0.5)).alias("kept"),
                    "quality_probability"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document, of which the one with the smallest id is kept."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = near_duplicates.near_duplicates(docs, "doc_id", "text", n=5, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    found = decontamination.find_benchmark(docs, "text", benchmark, "item_id", "text", longest=13)
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(F.col("found")).alias("contaminated"))


# Labelled documents that a classifier is fitted on at most.
FIT_ROWS = 20_000

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def select_by_importance(spark: SparkSession, root: str) -> DataFrame:
    """Weigh every document by how much it reads like labelled good text, and draw as many as are likely good.

    Good are documents of quality 1 that aren't toxic. The model of good text is
    fitted on those among at most ``FIT_ROWS`` labelled documents, the one of
    text as it comes on all documents; all are weighed.
    """
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).where("doc_id is not null")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).select(
        "doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    sample = write_and_read(spark, sample, new_work_dir(spark, "labels"))
    # At most FIT_ROWS ids.
    ratios = importance.fit(docs.join(F.broadcast(sample), "doc_id", "left"), "text", "good")
    share = sample.agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.0
    model = spark.sparkContext.broadcast(ratios)
    weighed = docs.select("doc_id", importance.weight(F.col("text"), model).alias("log_weight"))
    weighed = write_and_read(spark, weighed.withColumn("noisy", F.col("log_weight") + importance.gumbel(F.col("doc_id"), 0)),
                             new_work_dir(spark, "weights"))
    kept = importance.largest(weighed, "noisy", round(share * weighed.count()))
    return weighed.select("doc_id", "log_weight", kept.alias("kept"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    pages = spark.read.parquet(table_path(root, "pages"))
    return pages.select("page_id", "url", extraction.main_text(F.col("html")).alias("text")).select(
        "*", F.char_length("text").cast("long").alias("n_chars"))


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed: by the longest rule that fits, else by its host's labelled pages.

    An address ends in the id of the document that the page shows, and the
    page is bad if that document is labelled toxic or of low quality.
    """
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    labels = spark.read.parquet(table_path(root, "labels")).groupBy(F.col("doc_id").alias("shown")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    host, path = urls.split_url(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    shown = F.expr("try_cast(nullif(regexp_extract(path, '([0-9]+)[^0-9/]*/?$', 1), '') as bigint)")
    pages = write_and_read(spark, pages.withColumn("shown", shown).join(labels, "shown", "left").drop("shown"),
                           new_work_dir(spark, "addresses"))
    judged = urls.reject_templates(pages, "host", "path", "bad")
    ruled = urls.match_rule(F.col("page.host"), F.col("page.path"), URL_RULES)
    return judged.withColumn("by", ruled).select(
        "page.page_id", "page.host", "page.path", "by.rule",
        F.coalesce("by.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"), "template")


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to a language model that learns from six documents in seven."""
    docs = spark.read.parquet(table_path(root, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = suffix_tree.score(docs, "doc_id", "text", ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    The mix is as large as all documents together. Sources, in the order of
    their names, weigh 1, 2, 3 and so on in turn; no document is taken more
    than three times.
    """
    mix, items = plan_mix(spark.read.parquet(table_path(root, "documents")))
    source = F.col("sources")[0]
    sizes = items.groupBy(source.alias("name")).agg(F.sum("size").alias("source_size"))
    targets = spark.createDataFrame([(s, float(t)) for s, t in mix.targets.items()], "target_of string, target double")
    table = sizes.join(targets, F.col("name").eqNullSafe(F.col("target_of")))
    # A row for each source.
    return (mix.apply(items, items["sources"], "copies")
            .join(F.broadcast(table), source.eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    source.alias("source")))


def plan_mix(docs: DataFrame, key: str = "doc_id") -> tuple[mixing.Mix, DataFrame]:
    """Decide how often to take each document; also the stored sizes and sources of the documents."""
    spark = docs.sparkSession
    items = write_and_read(spark, docs.select(key, F.array("source").alias("sources"),
                                              count_words(F.col("text")).alias("size")), new_work_dir(spark, "mix"))
    sums = items.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in sorted(sums, key=lambda r: (r["source"] is None, r["source"] or ""))}
    targets = mixing.share_out(sizes, {s: 1 + i % 3 for i, s in enumerate(sizes)}, most=3)
    return mixing.Mix(items, key, "size", "sources", targets, most=3), items


def deal_to_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of each document in 8 shards, and its shard if there were 9."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    return sharding.write_shards(docs, "doc_id", 8, new_work_dir(spark, "shards")).select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc.doc_id"), 9).alias("grown_shard"))


def tokenize(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids and check them as read back from the files.

    ``tokenizer`` is the path of a definition; without it,
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names is used.
    """
    return token_rows(spark.read.parquet(table_path(root, "documents")), tokenizer)


def token_rows(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_work_dir(docs.sparkSession, "tokens")
    # This tokenizer drops white space, so words can be encoded one by one.
    index = tokens.write_tokens(docs, "doc_id", "text", Path(tokenizer).read_text(), 1, path, by_word=True)
    found = tokens.find_tokens(index, docs.select("doc_id"))
    return tokens.read_tokens(found, path).withColumnRenamed("key", "doc_id")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Mend conversations given as ``conv_id``, ``turn``, ``role`` and ``text``: their faults, the edits and a checksum of the result."""
    plans, ordered = conversations.plan_repairs(rows, "conv_id", "turn", "role", "text")
    sums = conversations.checksums(conversations.repair(plans, ordered)).withColumnRenamed("key", "repaired")
    # A conversation without any turns left has no checksum yet.
    return plans.join(sums, F.col("key").eqNullSafe(F.col("repaired")), "left").select(
        F.col("key").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))


def align_tokenizers(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    ``tokenizers`` is the folder with ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; without it, ``TOKENIZER_DIR`` names the folder.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(table_path(root, "documents"))
    found = alignment.align(docs, "doc_id", "text", (folder / "byte_bpe_50k.json").read_text(),
                            (folder / "piece_bpe_32k.model").read_bytes())
    return found.select(F.col("key").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers in each document, as counts, as a checksum and with what the trees add."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = personal_data.find_spans(docs, "text")
    counts = [personal_data.count_kind(F.col("sure"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(personal_data.describe(F.col("sure")), 256).alias("base_sha256"),
                        personal_data.describe(F.col("spans")).alias("spans"))
