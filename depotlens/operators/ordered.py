"""Ordered scans that stay parallel when one key holds most of the rows.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, and a window without a partition sends the whole table there. These
helpers split each key's rows into ranges of the order column ("buckets"):
the scan runs inside each (key, bucket) in parallel, a small per-bucket
summary is scanned per key (at most ``n_buckets`` rows per key), and the two
are joined back. A key holding a third of all rows is spread over all buckets.

The order column may have any sortable type, a struct too, but must be unique
within each key, and key columns must not be NULL. The input is checkpointed to
``spark.checkpoint.dir`` once, because the scan reads it three times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_ord_bucket"


def _with_bucket(df: DataFrame, order_col: str, n_buckets: int | None, keys: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` once (a reliable checkpoint in the shared folder,
    since it is read three times) and add its order-range bucket.

    Spark samples the order column to cut it into ranges of about equal row
    counts, so outlying values don't leave all others in one range. Rows of
    different keys may share a place in the order; the keys part them.
    """
    n = n_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartitionByRange(n, order_col, *(keys or [])).withColumn(_B, F.spark_partition_id().cast("long")).checkpoint(eager=True)


def _key_window(keys: list[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _running(df: DataFrame, keys: list[str], order_col: str, values: dict[str, str], how: str,
             inclusive: bool, n_buckets: int | None) -> DataFrame:
    """Add each output column of ``values`` as the running aggregate of the column it maps to."""
    agg = {"sum": F.sum, "max": F.max}[how]
    d = _with_bucket(df, order_col, n_buckets, keys)
    upto = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(*keys, _B).orderBy(order_col)
               .rowsBetween(Window.unboundedPreceding, upto))
    prev_w = _key_window(keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    local, prev = {}, []
    for out, value in values.items():
        local[f"_ord_local_{out}"] = agg(value).over(local_w)
        prev.append(agg(f"_ord_total_{out}").over(prev_w).alias(f"_ord_prev_{out}"))
    per_bucket = d.groupBy(*keys, _B).agg(*[agg(v).alias(f"_ord_total_{o}") for o, v in values.items()])
    joined = d.withColumns(local).join(per_bucket.select(*keys, _B, *prev), [*keys, _B])
    combined = {}
    for out in values:
        before, here = F.col(f"_ord_prev_{out}"), F.col(f"_ord_local_{out}")
        combined[out] = (F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0)) if how == "sum"
                         else F.greatest(before, here))
    return joined.withColumns(combined).drop(_B, *local, *[f"_ord_prev_{o}" for o in values])


def running_aggregate(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                      out_col: str, how: str = "sum", inclusive: bool = True,
                      n_buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the running ``sum`` or ``max`` of ``value_col`` per key in
    ``order_col`` order, including the current row when ``inclusive``.

    Rows with no earlier value get NULL for an exclusive max and 0 for a sum.
    """
    return _running(df, keys, order_col, {out_col: value_col}, how, inclusive, n_buckets)


def running_sums(df: DataFrame, keys: list[str], order_col: str, sums: dict[str, str],
                 n_buckets: int | None = None) -> DataFrame:
    """Add several running sums in one scan: ``sums`` maps each new column to the
    column it sums per key in ``order_col`` order, the current row included."""
    return _running(df, keys, order_col, sums, "sum", True, n_buckets)


def running_latest(df: DataFrame, keys: list[str], order_col: str, values: dict[str, str],
                   n_buckets: int | None = None) -> DataFrame:
    """Add several running maxima in one scan, the current row included. Of structs that begin
    with a value that rises in ``order_col`` order, this is the latest; NULL ones are passed over."""
    return _running(df, keys, order_col, values, "max", True, n_buckets)


def previous_value(df: DataFrame, keys: list[str], order_col: str, value: Column,
                   out_col: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: ``value`` taken from the previous row of the same key in
    ``order_col`` order, NULL on a key's first row."""
    d = _with_bucket(df.withColumn("_ord_val", value), order_col, n_buckets, keys)
    local_w = Window.partitionBy(*keys, _B).orderBy(order_col)
    d = (d.withColumn("_ord_lag", F.lag("_ord_val").over(local_w))
          .withColumn("_ord_rn", F.row_number().over(local_w)))
    last = d.groupBy(*keys, _B).agg(F.max_by("_ord_val", order_col).alias("_ord_last"))
    prev_w = _key_window(keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_ord_carry", F.last("_ord_last", ignorenulls=True).over(prev_w)).drop("_ord_last")
    out = F.when(F.col("_ord_rn") == 1, F.col("_ord_carry")).otherwise(F.col("_ord_lag"))
    return (d.join(carry, [*keys, _B]).withColumn(out_col, out)
              .drop(_B, "_ord_val", "_ord_lag", "_ord_rn", "_ord_carry"))


def number_rows(df: DataFrame, order_col: str, out_col: str, start: int | Column = 1,
                n_buckets: int | None = None) -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order_col`` order, offset so that the
    first row gets ``start``, without collecting the rows into one task."""
    counted = running_aggregate(df.withColumn("_ord_one", F.lit(1)), [], order_col,
                                "_ord_one", "_ord_n", "sum", True, n_buckets)
    first = start if isinstance(start, Column) else F.lit(start)
    return counted.withColumn(out_col, (first + F.col("_ord_n") - 1).cast("long")).drop("_ord_one", "_ord_n")
