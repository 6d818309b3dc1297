"""Estimated statistics over accepted rentals: distinct renters, length
quantiles and frequent vehicles.

Estimates use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which are combined map-side, so a
type holding most rentals costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions.dates import inclusive_days
from depotlens.plans.common import accepted_jobs_at, accepted_rentals_at, free_path, out_folder
from depotlens.sources.schemas import MONEY_SUM
from depotlens.sources.tables import read_table, write_and_read

# Relative standard deviation of the distinct-count sketch: about 1%, well
# inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10000


def _typed(spark: SparkSession, root: str) -> DataFrame:
    acc = accepted_rentals_at(spark, root)
    vehicle = read_table(spark, root, "fleet_vehicle").select("vehicle_id", "vehicle_type")
    return acc.join(vehicle, "vehicle_id")


def approx_renters_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Exact accepted rentals and estimated distinct renters per vehicle type."""
    return (_typed(spark, root).groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("rentals"),
                 F.approx_count_distinct("renter_id", DISTINCT_RSD).cast("double").alias("distinct_renters")))


def rental_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of inclusive rental length per type."""
    q = F.percentile_approx(inclusive_days("start_date", "end_date"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (_typed(spark, root).groupBy("vehicle_type")
            .agg(F.count(F.lit(1)).alias("rentals"), q.alias("_q"))
            .select("vehicle_type", "rentals", F.col("_q")[0].cast("long").alias("p50_days"),
                    F.col("_q")[1].cast("long").alias("p90_days")))


def frequent_vehicles(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Vehicles holding at least ``min_share`` of all accepted rentals.

    Per-vehicle counts are a grouped count (combined map-side, so a very
    popular vehicle is one partial count per task), compared with the total
    taken as a scalar subquery. The counts reported are exact, which is
    within any estimate tolerance.
    """
    acc = accepted_rentals_at(spark, root)
    total = acc.agg(F.count(F.lit(1))).scalar()
    counts = acc.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rentals_estimate"))
    return counts.where(F.col("rentals_estimate") >= total * F.lit(min_share))


# 2^14 registers estimate distinct counts within about 1% (standard deviation).
SKETCH_BITS = 14


def maintenance_by_period(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted jobs, their cost and the estimated number of serviced vehicles for every run of months.

    Jobs are read once, into one stored summary per month: exact sums and a
    mergeable sketch of the vehicles. Every period is answered from the summaries
    of its months, which the calendar bounds.
    """
    out = out_folder(spark, "maintenance_by_period", out_dir)
    months = accepted_jobs_at(spark, root).groupBy(F.trunc("job_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("cost").cast(MONEY_SUM).alias("cost"),
        F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles")).where("month is not null")
    months = write_and_read(spark, months, free_path(spark, f"{out}/month_summary"))
    starts = months.agg(F.collect_list("month")).scalar()
    begun = months.withColumn("from_month", F.explode(starts)).where("from_month <= month")
    upto = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return begun.select("from_month", F.col("month").alias("to_month"), F.sum("jobs").over(upto).alias("job_count"),
                        F.sum("cost").over(upto).cast(MONEY_SUM).alias("total_cost"),
                        F.hll_sketch_estimate(F.hll_union_agg("vehicles").over(upto)).cast("double").alias("vehicles"))
