"""From raw documents to token files: five stages, each over all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.llm import stages
from depotlens.session import new_work_dir
from depotlens.sources.tables import table_path, write_and_read

STAGES = [
    ("quality rules", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each),
    ("benchmark text", stages.drop_contaminated),
    ("mix of sources", stages.mix),
    ("token files", stages.write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; what each returns is stored before the next begins."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for _, stage in STAGES[:-1]:
        docs = write_and_read(spark, stage(spark, docs, root), new_work_dir(spark, "corpus"))
    return STAGES[-1][1](spark, docs, root)
