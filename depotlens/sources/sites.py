"""Tables at other sites, regional fragments and bulk loads between sites.

A site is described by a small dict: ``{"format": "parquet", "root": path}``
for a folder of tables, or ``{"format": "jdbc", "url": ..., "properties":
{...}, "partition_column": ..., "num_partitions": n}`` for a database reached
over JDBC. Either way the reader returns a DataFrame, so every plan runs
unchanged whether its inputs are local or remote; filters and column
selections on a JDBC read are pushed to the database by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.sources.schemas import SCHEMAS
from depotlens.sources.tables import read_table


def remote_scan(spark: SparkSession, site: dict, table: str) -> DataFrame:
    """Read ``table`` at ``site`` with its declared column types."""
    if site.get("format", "parquet") == "parquet":
        return read_table(spark, site["root"], table)
    reader = spark.read.format("jdbc").option("url", site["url"]).option("dbtable", table)
    for k, v in (site.get("properties") or {}).items():
        reader = reader.option(k, v)
    if site.get("partition_column"):
        bounds = site["bounds"]
        reader = (reader.option("partitionColumn", site["partition_column"])
                  .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                  .option("numPartitions", str(site.get("num_partitions", 8))))
    df = reader.load()
    schema = SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def remote_append(df: DataFrame, site: dict, table: str) -> None:
    """Append rows to ``table`` at ``site``."""
    if site.get("format", "parquet") == "parquet":
        df.write.mode("append").parquet(f"{site['root'].rstrip('/')}/{table}.parquet")
    else:
        writer = df.write.mode("append").format("jdbc").option("url", site["url"]).option("dbtable", table)
        for k, v in (site.get("properties") or {}).items():
            writer = writer.option(k, v)
        writer.save()


def label_fragments(df: DataFrame, fragments: list[tuple[str, Column]], col: str = "fragment") -> DataFrame:
    """Tag each row with the first fragment whose predicate holds, else NULL.

    One scan labels every row, so the fragments plus the unmatched rows are
    exactly the input.
    """
    label = F.lit(None).cast("string")
    for name, cond in reversed(fragments):
        label = F.when(cond, F.lit(name)).otherwise(label)
    return df.withColumn(col, label)


def fragment_table(df: DataFrame, fragments: list[tuple[str, Column]], target: str,
                   col: str = "fragment") -> DataFrame:
    """Store each fragment as its own folder (``target/fragment=<name>``);
    unmatched rows land in the default-partition folder. Returns the labelled rows."""
    labelled = label_fragments(df, fragments, col)
    labelled.write.mode("errorifexists").partitionBy(col).parquet(target)
    return labelled


def by_position(df: DataFrame, names: list[str], types: list) -> DataFrame:
    """The first ``len(names)`` columns of ``df``, renamed and cast by position."""
    cols = df.columns[: len(names)]
    return df.select(*[F.col(c).cast(t).alias(n) for c, n, t in zip(cols, names, types)])


def bulk_load(source: DataFrame, target: str, names: list[str], types: list,
              parallelism: int = 1, mode: str = "append") -> None:
    """Copy ``source`` into a staging table by column position.

    With the default degree of 1 (no hint) each input split is written by its
    own task, so the load grows with the source instead of passing it through
    one writer. A larger ``parallelism`` asks for exactly that many writers
    (each writes its own files). It changes speed and file count only, never
    the rows loaded.
    """
    rows = by_position(source, names, types)
    if parallelism > 1:
        rows = rows.repartition(parallelism)
    rows.write.mode(mode).parquet(target)


def truncate_reload(source: DataFrame, target: str, names: list[str], types: list,
                    parallelism: int = 1) -> None:
    """Empty the staging table and load it again: an overwrite in one write."""
    bulk_load(source, target, names, types, parallelism, mode="overwrite")
