"""The stages of the corpus pipeline.

Each takes the session, the documents that the stage before has kept, and the
folder of the stored tables. All but the last return rows with the columns of
the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.llm import decontamination, jobs, near_duplicates
from depotlens.session import new_work_dir
from depotlens.sources.tables import table_path, write_and_read


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    # Each verdict stays in the row of its document, as ids may be null or repeat.
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return jobs.quality_rows(rows, "doc").where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any if none has an id."""
    # Ids may be null or repeat, so rows are told apart by a number; it is stored, as it must not change.
    rows = write_and_read(spark, docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")),
                          new_work_dir(spark, "rows"))
    groups = near_duplicates.near_duplicates(rows.select("row", "doc.text"), "row", "text", n=5, percent=80)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (rows.select("row", "doc.doc_id").join(groups, F.col("row") == F.col("id")).groupBy("component")
            .agg(F.min(order)["row"].alias("row")))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text; leave the others as they are."""
    benchmark = spark.read.parquet(table_path(root, "benchmark"))
    found = decontamination.find_benchmark(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")),
                                           "text", benchmark, "item_id", "text", longest=13)
    return found.where(~decontamination.is_contaminated(F.col("found"))).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    # Documents without an id are drawn by their text, so that only equal ones go together.
    drawn = F.coalesce(F.col("doc_id").cast("string"), F.format_string("text %d", F.xxhash64("text"))).alias("drawn")
    mixed, _ = jobs.plan_mix(docs.select(drawn, "source", "text"), "drawn")
    taken = mixed.apply(docs.select(drawn, F.struct("*").alias("doc")), F.array("doc.source"), "times")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents as token ids and return where each lies and its checksum."""
    return jobs.token_rows(docs)
