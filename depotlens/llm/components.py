"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest id that each linked id reaches, as rows of ``node`` and ``component``.

    Large-star and small-star take turns: each node tells its larger, then its
    smaller neighbours the smallest id it knows, until every component is a
    star around its smallest id. Neighbours are never gathered in one place:
    each step is a minimum per node, joined back to the links. Links with a
    null end are left out; ids without a link are not in the result.
    """
    spark = links.sparkSession
    ends = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        f"`{a}` is not null and `{b}` is not null")
    edges = write_and_read(spark, ends.where("high > low").distinct(), new_work_dir(spark, "links"))
    before = None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "least").distinct()
        # Every link now leads from a node to a smaller one.
        least = large.groupBy("node").agg(F.min("least").alias("small"))
        joined = large.join(least, "node")
        small = (joined.where("least > small").select(F.col("least").alias("high"), F.col("small").alias("low"))
                 .union(least.select(F.col("node").alias("high"), F.col("small").alias("low"))).distinct())
        edges = write_and_read(spark, small, new_work_dir(spark, "links"))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = now
