"""Reading and writing the stored tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` entry per
table (a file or a folder of part files). Reads always use the declared
schema; writes go to new locations and never over a path a plan still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Store a result as Parquet. The default refuses to replace an existing table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str,
                   mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` and return the stored copy.

    Reading back cuts the lineage: later actions scan the written files
    instead of recomputing the plan, and the result is exactly what was stored.
    """
    write_table(df, path, mode)
    return spark.read.schema(df.schema).parquet(path)


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query as a temporary view, replacing any earlier definition."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_copies(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """Keep ``cols`` (and ``key``) of a table whose re-sent rows are exact
    copies sharing their key, with one row per key.

    Selecting first lets the scan read only those columns, and de-duplicating
    on the key alone shuffles one narrow row per input row, partitioned the
    way a later join on ``key`` needs it. Only for tables where rows equal in
    ``key`` are copies; otherwise use ``distinct()``.
    """
    keep = [key, *[c for c in cols if c != key]]
    return df.select(*keep).dropDuplicates([key])
