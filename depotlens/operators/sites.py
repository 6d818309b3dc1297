"""Consistency between sites: paired loads, reconciliation, pending writes,
conflicting and competing updates.

The commit protocol itself belongs to the storage layer; these operators
answer the data questions behind it with joins and grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.sources.schemas import MONEY_SUM


def payment_sums(payments: DataFrame) -> DataFrame:
    """(rental_id, paid, payments) per rental: amount sum and row count."""
    return (payments.groupBy("rental_id")
                    .agg(F.sum("amount").cast(MONEY_SUM).alias("paid"),
                         F.count(F.lit(1)).alias("payments")))


def reconcile(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify every rental id seen at either site.

    ``remote_only``: only payments carry it; ``local_only``: no payment;
    ``amount_differs``: the paid sum differs from the cost or the cost is
    NULL; else ``matched``.
    """
    r = rentals.select("rental_id", F.col("total_cost").alias("cost"), F.lit(True).alias("_r"))
    j = r.join(payment_sums(payments), "rental_id", "full_outer")
    state = (F.when(F.col("_r").isNull(), F.lit("remote_only"))
              .when(F.col("payments").isNull(), F.lit("local_only"))
              .when(F.col("cost").isNull() | (F.col("paid") != F.col("cost")), F.lit("amount_differs"))
              .otherwise(F.lit("matched")))
    return j.select("rental_id", state.alias("state"), "cost", "paid")


def paired_verdicts(rentals: DataFrame, payments: DataFrame, rental_ok, payment_ok) -> DataFrame:
    """Accept a rental together with all its payments, or neither.

    ``rental_ok`` and ``payment_ok`` are Column conditions on each side.
    One row per rental id in either table: (rental_id, accepted, reason, payments).
    """
    r = rentals.select("rental_id", F.coalesce(rental_ok, F.lit(False)).alias("_rok"))
    r = r.groupBy("rental_id").agg(F.bool_and("_rok").alias("_rok"))
    p = (payments.withColumn("_pok", F.coalesce(payment_ok, F.lit(False)))
                 .groupBy("rental_id").agg(F.count(F.lit(1)).alias("payments"),
                                           F.bool_and("_pok").alias("_pok")))
    j = r.join(p, "rental_id", "full_outer")
    reason = (F.when(F.col("_rok").isNull(), F.lit("no_rental"))
               .when(~F.col("_rok"), F.lit("rental_invalid"))
               .when(F.col("_pok").isNull(), F.lit("no_payment"))
               .when(~F.col("_pok"), F.lit("payment_invalid")))
    return j.select("rental_id", reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"))


def conflicting(changes: DataFrame, key: str = "rental_id") -> DataFrame:
    """Keys changed from two or more sites, with the first change's site.

    Sites per key are few, so the sorted site list stays small.
    """
    g = changes.groupBy(key).agg(
        F.count_distinct("site").alias("sites"),
        F.count(F.lit(1)).alias("changes"),
        F.min("seq").alias("first_seq"),
        F.min_by("site", "seq").alias("first_site"),
        F.array_sort(F.collect_set("site")).alias("sites_list"))
    return g.where(F.col("sites") >= 2)


def merge_increments(base: DataFrame, deltas: DataFrame, key: str = "rental_id") -> DataFrame:
    """Add up competing increments per key so none is lost: +1 and +2 give +3.

    ``deltas`` is (key, increment); ``base`` is (key, base_cost). Summation is
    order-free, so the result does not depend on which site wrote first.
    """
    agg = deltas.groupBy(key).agg(F.count(F.lit(1)).alias("updates"),
                                  F.sum("increment").cast(MONEY_SUM).alias("increment"))
    j = agg.join(base, key, "left")
    return j.select(key, F.col("updates").cast("long"), "base_cost", "increment",
                    (F.col("base_cost") + F.col("increment")).cast("decimal(23,2)").alias("merged_cost"))
