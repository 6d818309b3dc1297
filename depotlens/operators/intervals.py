"""Day ranges: which of them overlap, and which stand when only one may hold a day.

A range of days belongs to a level of a binary tree over all days: the lowest
whose nodes are as long as the range, so that it touches two of them at most. The
shorter of two overlapping ranges is looked up among the nodes of the longer one's
level. Only levels that occur are looked up, so a range costs a few rows however
long it is, and only ranges near each other meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges of up to 2^3 days share the lowest level.
LOWEST_LEVEL = 3


def _level(start: str, end: str) -> Column:
    return F.greatest(F.lit(LOWEST_LEVEL), F.ceil(F.log2(F.datediff(end, start) + 1)).cast("int"))


def _nodes(start: str, end: str, levels: Column) -> Column:
    """The nodes of each given level that a range touches."""
    node = lambda date, level: F.floor(F.unix_date(date) / F.pow(F.lit(2), level)).cast("long")
    return F.flatten(F.transform(levels, lambda level: F.transform(
        F.sequence(node(start, level), node(end, level)), lambda n: F.struct(level.alias("level"), n.alias("node")))))


def overlaps(left: DataFrame, right: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """All pairs of rows with the same ``key`` that share a day, ends included, each pair once.

    The rows come back as the structs ``a`` and ``b``. Both tables are read more
    than once, so they should be stored or cheap. Rows with a null key or date,
    or that end before they start, meet nothing.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull() & (F.col(end) >= F.col(start))).select(
            F.struct("*").alias("row"), F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"),
            _level(start, end).alias("own"))

    a, b = prepared(left), prepared(right)
    # At most 22 numbers.
    used = sorted({r[0] for r in a.select("own").union(b.select("own")).distinct().collect()})
    levels = F.array(*map(F.lit, used)).cast("array<int>")

    def meet(long: DataFrame, short: DataFrame, long_name: str, short_name: str, equal: bool) -> DataFrame:
        above = F.filter(levels, lambda level: (level >= F.col("own")) if equal else (level > F.col("own")))
        long = long.select("*", F.explode(_nodes("start", "end", F.array("own"))).alias("at")).select(
            F.col("row").alias(long_name), "key", "at.level", "at.node", F.col("start").alias("long_start"), F.col("end").alias("long_end"))
        short = short.select("*", F.explode(_nodes("start", "end", above)).alias("at")).select(
            F.col("row").alias(short_name), "key", "at.level", "at.node", F.col("start").alias("short_start"), F.col("end").alias("short_end"))
        first, last = F.greatest("long_start", "short_start"), F.least("long_end", "short_end")
        # Two ranges may share both nodes; the one with their first common day counts.
        once = F.floor(F.unix_date(first) / F.pow(F.lit(2), F.col("level"))).cast("long") == F.col("node")
        return long.join(short, ["key", "level", "node"]).where((first <= last) & once).select("a", "b")

    return meet(a, b, "a", "b", True).union(meet(b, a, "b", "a", False))


def keep_first(ranges: DataFrame, key: str, start: str, end: str, order: Column) -> DataFrame:
    """Which ranges stand when, per key and in ``order``, each is kept unless it shares a day with one kept before it.

    Returns the kept ones as ``key``, ``start``, ``end`` and ``order``, which must be unique. Equal ranges
    are reduced to their first, and ranges that hold a shorter one with the same
    start and an earlier place are left out: whatever blocks that one blocks them.
    What remains of a key is bounded by the days of its calendar, not by its rows.
    """
    first = ranges.groupBy(F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end")).agg(F.min(order).alias("order"))
    shorter = Window.partitionBy("key", "start").orderBy("end").rowsBetween(Window.unboundedPreceding, -1)
    first = first.withColumn("before", F.min("order").over(shorter)).where(F.col("before").isNull() | (F.col("order") < F.col("before")))
    row = F.struct("order", "start", "end")
    calendar = first.groupBy("key").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    kind = calendar.schema["rows"].dataType.simpleString()
    share = lambda x, y: (x["start"] <= y["end"]) & (y["start"] <= x["end"])
    kept = F.aggregate("rows", F.array().cast(kind), lambda kept, r: F.when(F.exists(kept, lambda k: share(k, r)), kept).otherwise(
        F.concat(kept, F.array(r))))
    return calendar.select("key", F.explode(kept).alias("r")).select("key", "r.start", "r.end", "r.order")


def merge_ranges(ranges: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The longest stretches of days that the ranges of each ``key`` cover together, as ``key``, ``start`` and ``end``.

    Ranges that overlap or follow on the next day are one stretch. Of those that
    start on one day only the longest matters, so a key needs no more rows than
    its calendar has days. Rows with nulls, or that end before they start, cover nothing.
    """
    longest = (ranges.where(F.col(key).isNotNull() & (F.col(end) >= F.col(start)))
               .groupBy(F.col(key).alias("key"), F.col(start).alias("start")).agg(F.max(end).alias("end")))
    by_start = Window.partitionBy("key").orderBy("start")
    upto = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = longest.withColumn("fresh", F.coalesce((F.datediff("start", upto) > 1).cast("int"), F.lit(1)))
    return (fresh.withColumn("stretch", F.sum("fresh").over(by_start)).groupBy("key", "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch"))
