"""Fleet reports: utilization, revenue, maintenance spend and rental activity.

Every report aggregates each fact table on its own key before joining it to
anything else, so joins see one row per vehicle, renter or staff member
instead of one per rental (no fan-out, less shuffle).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.functions.dates import active_on, inclusive_days, month_slices
from depotlens.operators.ordered import previous_value
from depotlens.plans.common import (
    DEFAULT_DAY,
    DEFAULT_MOMENT,
    accepted_jobs_at,
    accepted_payments_at,
    accepted_rentals_at,
    out_folder,
)
from depotlens.plans.sql_common import ACCEPTED_JOBS_SQL, ACCEPTED_PAYMENTS_SQL, ACCEPTED_RENTALS_SQL
from depotlens.sources.schemas import MONEY_SUM
from depotlens.sources.tables import define_view, drop_copies, read_table, write_and_read

# ---------------------------------------------------------------- utilization


def vehicle_utilization(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per vehicle: inclusive rented days and their share of the fleet-wide
    rental window, as a percentage rounded half away from zero.

    The window is one row, attached as a scalar subquery (no join). The
    percentage is computed in integers, so rounding is exact; a value of 1000
    or more is an error, as the two-decimal percentage type cannot hold it.
    Idle vehicles have 0; without any accepted rental the share is NULL.
    The report is written, and the stored copy is returned in vehicle order.
    """
    acc = accepted_rentals_at(spark, root)
    vehicle = read_table(spark, root, "fleet_vehicle")
    w = acc.agg((F.datediff(F.max("end_date"), F.min("start_date")) + 1).cast("long").alias("w")).scalar()
    days = acc.groupBy("vehicle_id").agg(F.sum(inclusive_days("start_date", "end_date")).alias("_days"))
    rented = F.coalesce(F.col("_days"), F.lit(0)).cast("long")
    # Hundredths of a percent, rounded half up in integer arithmetic.
    hundredths = F.expr("(coalesce(_days, 0) * 20000 + _w) div (2 * _w)")
    pct = (F.when(F.col("_w").isNull(), F.lit(None))
            .when(hundredths >= 100000,
                  F.raise_error(F.lit("utilization_pct of 1000 or more does not fit decimal(5,2)")))
            .otherwise((hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(5,2)")))
    report = (vehicle.join(days, "vehicle_id", "left").withColumn("_w", w)
              .select("vehicle_id",
                      F.concat(F.col("make"), F.lit(" "), F.col("model")).alias("label"),
                      "vehicle_type", rented.alias("rented_days"),
                      pct.cast("decimal(5,2)").alias("utilization_pct")))
    path = f"{out_folder(spark, 'vehicle_utilization', out_dir)}/vehicle_utilization"
    return write_and_read(spark, report, path).orderBy("vehicle_id")


VEHICLE_UTILIZATION_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
win AS (SELECT datediff('day', min(start_date), max(end_date)) + 1 AS w FROM accepted),
days AS (
  SELECT vehicle_id, sum(datediff('day', start_date, end_date) + 1) AS d
  FROM accepted GROUP BY vehicle_id
)
SELECT v.vehicle_id, v.make || ' ' || v.model AS label, v.vehicle_type,
       CAST(coalesce(d.d, 0) AS BIGINT) AS rented_days,
       CASE WHEN win.w IS NULL THEN NULL
            ELSE CAST(CAST((coalesce(d.d, 0) * 20000 + win.w) // (2 * win.w) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2))
       END AS utilization_pct
FROM fleet_vehicle v LEFT JOIN days d ON v.vehicle_id = d.vehicle_id CROSS JOIN win
ORDER BY v.vehicle_id
"""

# ---------------------------------------------------------------- revenue


def _paid_per_rental(payments: DataFrame) -> DataFrame:
    return payments.groupBy("rental_id").agg(F.count(F.lit(1)).alias("_n"),
                                             F.sum("amount").alias("_amount"))


def revenue_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Paid rentals and payment revenue per vehicle type, highest revenue first.

    A rental paid twice counts twice; unpaid rentals count nothing.
    Payments are summed per rental, then per vehicle, and only then joined to
    the vehicle table for its type.
    """
    acc = accepted_rentals_at(spark, root)
    paid = _paid_per_rental(accepted_payments_at(spark, root, acc))
    per_vehicle = (acc.join(paid, "rental_id").groupBy("vehicle_id")
                      .agg(F.sum("_n").alias("_n"), F.sum("_amount").alias("_amount")))
    vehicle = read_table(spark, root, "fleet_vehicle")
    return (per_vehicle.join(vehicle.select("vehicle_id", "vehicle_type"), "vehicle_id")
            .groupBy("vehicle_type")
            .agg(F.sum("_n").cast("long").alias("rentals_count"),
                 F.sum("_amount").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("vehicle_type").asc()))


REVENUE_BY_TYPE_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL}, {ACCEPTED_PAYMENTS_SQL}
SELECT v.vehicle_type, CAST(count(*) AS BIGINT) AS rentals_count,
       CAST(sum(p.amount) AS DECIMAL(22,2)) AS total_revenue
FROM accepted a JOIN paid p ON a.rental_id = p.rental_id
JOIN fleet_vehicle v ON v.vehicle_id = a.vehicle_id
GROUP BY v.vehicle_type
ORDER BY total_revenue DESC, vehicle_type
"""


def vehicle_financials(spark: SparkSession, root: str, view_name: str = "vehicle_financials") -> DataFrame:
    """Per vehicle payment revenue, maintenance cost and net result, kept as a
    named view. Each side is aggregated per vehicle before the left joins, so
    a vehicle with many rentals and many jobs does not multiply rows."""
    acc = accepted_rentals_at(spark, root)
    paid = _paid_per_rental(accepted_payments_at(spark, root, acc))
    revenue = (acc.join(paid, "rental_id").groupBy("vehicle_id")
                  .agg(F.sum("_amount").alias("_revenue")))
    cost = accepted_jobs_at(spark, root).groupBy("vehicle_id").agg(F.sum("cost").alias("_cost"))
    vehicle = read_table(spark, root, "fleet_vehicle")
    rev = F.coalesce(F.col("_revenue"), F.lit(0)).cast(MONEY_SUM)
    mnt = F.coalesce(F.col("_cost"), F.lit(0)).cast(MONEY_SUM)
    df = (vehicle.join(revenue, "vehicle_id", "left").join(cost, "vehicle_id", "left")
          .select("vehicle_id", "make", "model", "vehicle_type",
                  rev.alias("total_revenue"), mnt.alias("total_maintenance_cost"),
                  (rev - mnt).cast("decimal(23,2)").alias("net"))
          .orderBy(F.col("total_revenue").desc(), F.col("vehicle_id").asc()))
    return define_view(df, view_name)


VEHICLE_FINANCIALS_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL}, {ACCEPTED_PAYMENTS_SQL}, {ACCEPTED_JOBS_SQL},
rev AS (SELECT a.vehicle_id, sum(p.amount) AS r FROM accepted a JOIN paid p USING (rental_id) GROUP BY 1),
mnt AS (SELECT vehicle_id, sum(cost) AS c FROM jobs GROUP BY 1)
SELECT v.vehicle_id, v.make, v.model, v.vehicle_type,
       CAST(coalesce(rev.r, 0) AS DECIMAL(22,2)) AS total_revenue,
       CAST(coalesce(mnt.c, 0) AS DECIMAL(22,2)) AS total_maintenance_cost,
       CAST(coalesce(rev.r, 0) - coalesce(mnt.c, 0) AS DECIMAL(23,2)) AS net
FROM fleet_vehicle v LEFT JOIN rev USING (vehicle_id) LEFT JOIN mnt USING (vehicle_id)
ORDER BY total_revenue DESC, vehicle_id
"""


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rentals, paid rentals and paid revenue per renter region.

    Region text is folded (trimmed, upper case) into the fragment key; a
    missing region is its own group.
    """
    acc = accepted_rentals_at(spark, root)
    paid = _paid_per_rental(accepted_payments_at(spark, root, acc))
    per_renter = (acc.join(paid, "rental_id", "left").groupBy("renter_id")
                     .agg(F.count(F.lit(1)).alias("_rentals"),
                          F.count("_n").alias("_paid"),
                          F.sum("_amount").alias("_revenue")))
    renter = read_table(spark, root, "renter").select(
        "renter_id", F.upper(F.trim("region")).alias("region_key"))
    return (per_renter.join(renter, "renter_id").groupBy("region_key")
            .agg(F.sum("_rentals").cast("long").alias("rentals"),
                 F.sum("_paid").cast("long").alias("paid_rentals"),
                 F.coalesce(F.sum("_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue")))


REVENUE_BY_REGION_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL}, {ACCEPTED_PAYMENTS_SQL},
per AS (SELECT rental_id, count(*) AS n, sum(amount) AS amt FROM paid GROUP BY 1)
SELECT upper(trim(r.region)) AS region_key, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(per.n) AS BIGINT) AS paid_rentals,
       CAST(coalesce(sum(per.amt), 0) AS DECIMAL(22,2)) AS revenue
FROM accepted a JOIN renter r ON r.renter_id = a.renter_id
LEFT JOIN per ON per.rental_id = a.rental_id
GROUP BY 1
"""

# ---------------------------------------------------------------- maintenance


def _staff_totals(spark: SparkSession, root: str) -> DataFrame:
    return (accepted_jobs_at(spark, root).groupBy("staff_id")
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.sum("cost").cast(MONEY_SUM).alias("total_cost"),
                 F.max("job_date").alias("last_job_date")))


def top_maintenance_staff(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` staff members with the highest maintenance spend, ties to the
    lower id. Jobs are summed per staff member before the join; the top-k is a
    per-partition sort and a merge of ``k`` rows each."""
    staff = read_table(spark, root, "depot_staff")
    return (_staff_totals(spark, root).join(staff.select("staff_id", "full_name"), "staff_id")
            .select("staff_id", "full_name", F.col("total_cost").alias("total_maintenance_cost"))
            .orderBy(F.col("total_maintenance_cost").desc(), F.col("staff_id").asc())
            .limit(k))


TOP_MAINTENANCE_STAFF_SQL = f"""
WITH {ACCEPTED_JOBS_SQL}
SELECT s.staff_id, s.full_name, CAST(sum(j.cost) AS DECIMAL(22,2)) AS total_maintenance_cost
FROM jobs j JOIN depot_staff s ON s.staff_id = j.staff_id
GROUP BY s.staff_id, s.full_name
ORDER BY total_maintenance_cost DESC, staff_id
LIMIT 1
"""


def maintenance_spend_by_staff(spark: SparkSession, root: str) -> DataFrame:
    """Accepted job count, total cost and last job date per staff member."""
    staff = read_table(spark, root, "depot_staff")
    return (_staff_totals(spark, root).join(staff.select("staff_id", "full_name", "role"), "staff_id")
            .select("staff_id", "full_name", "role", "job_count", "total_cost", "last_job_date"))


MAINTENANCE_SPEND_BY_STAFF_SQL = f"""
WITH {ACCEPTED_JOBS_SQL}
SELECT s.staff_id, s.full_name, s.role, CAST(count(*) AS BIGINT) AS job_count,
       CAST(sum(j.cost) AS DECIMAL(22,2)) AS total_cost, max(j.job_date) AS last_job_date
FROM jobs j JOIN depot_staff s ON s.staff_id = j.staff_id
GROUP BY s.staff_id, s.full_name, s.role
"""


def maintenance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Accepted maintenance jobs, distinct vehicles and cost per calendar month."""
    jobs = accepted_jobs_at(spark, root)
    return (jobs.groupBy(F.trunc("job_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.count_distinct("vehicle_id").alias("vehicles"),
                 F.sum("cost").cast(MONEY_SUM).alias("total_cost"))
            .orderBy("month"))


MAINTENANCE_TREND_SQL = f"""
WITH {ACCEPTED_JOBS_SQL}
SELECT CAST(date_trunc('month', job_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS job_count,
       CAST(count(DISTINCT vehicle_id) AS BIGINT) AS vehicles,
       CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost
FROM jobs GROUP BY 1 ORDER BY 1
"""

# ---------------------------------------------------------------- rental activity


def rental_cost_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Rentals whose stored cost differs from inclusive days times the daily rate."""
    rental = drop_copies(read_table(spark, root, "rental_contract").where(F.col("end_date") >= F.col("start_date")),
                         "rental_id", "vehicle_id", "start_date", "end_date", "total_cost")
    vehicle = read_table(spark, root, "fleet_vehicle").where(F.col("daily_rate").isNotNull())
    days = inclusive_days("start_date", "end_date")
    expected = (F.col("days").cast("decimal(20,0)") * F.col("daily_rate")).cast(MONEY_SUM)
    return (rental.join(vehicle.select("vehicle_id", "daily_rate"), "vehicle_id")
            .withColumn("days", days)
            .withColumn("expected_cost", expected)
            .where(F.col("total_cost").isNull() | (F.col("total_cost") != F.col("expected_cost")))
            .select("rental_id", "vehicle_id", "days", "daily_rate", "expected_cost", "total_cost"))


RENTAL_COST_MISMATCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract WHERE end_date >= start_date),
x AS (
  SELECT r.rental_id, r.vehicle_id, CAST(datediff('day', r.start_date, r.end_date) + 1 AS BIGINT) AS days,
         v.daily_rate, r.total_cost
  FROM r JOIN fleet_vehicle v ON v.vehicle_id = r.vehicle_id WHERE v.daily_rate IS NOT NULL
)
SELECT rental_id, vehicle_id, days, daily_rate,
       CAST(days * daily_rate AS DECIMAL(22,2)) AS expected_cost, total_cost
FROM x WHERE total_cost IS NULL OR total_cost <> CAST(days * daily_rate AS DECIMAL(22,2))
"""


def vehicles_in_use(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Vehicles with an accepted rental covering ``as_of``, with their count and span."""
    acc = accepted_rentals_at(spark, root, active_on("start_date", "end_date", as_of))
    return acc.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("active_rentals"),
                                         F.min("start_date").alias("first_start"),
                                         F.max("end_date").alias("last_end"))


VEHICLES_IN_USE_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL}
SELECT vehicle_id, CAST(count(*) AS BIGINT) AS active_rentals, min(start_date) AS first_start,
       max(end_date) AS last_end
FROM accepted WHERE DATE '{DEFAULT_DAY}' BETWEEN start_date AND end_date
GROUP BY vehicle_id
"""


def count_rentals(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Stored rental rows, distinct rentals and rentals active on ``as_of``.

    The count runs as partial counts per task and one final sum; the
    distinct counts shuffle only the rental ids.
    """
    rental = read_table(spark, root, "rental_contract")
    active = F.when(active_on("start_date", "end_date", as_of), F.col("rental_id"))
    return rental.agg(F.count(F.lit(1)).alias("stored_rows"),
                      F.count_distinct("rental_id").alias("distinct_rentals"),
                      F.count_distinct(active).alias("active_rentals"))


COUNT_RENTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS stored_rows, CAST(count(DISTINCT rental_id) AS BIGINT) AS distinct_rentals,
       CAST(count(DISTINCT CASE WHEN DATE '{DEFAULT_DAY}' BETWEEN start_date AND end_date THEN rental_id END)
            AS BIGINT) AS active_rentals
FROM rental_contract
"""


def rental_observation_window(spark: SparkSession, root: str) -> DataFrame:
    """Earliest start, latest end and the inclusive window length over all stored rows."""
    rental = read_table(spark, root, "rental_contract")
    return rental.agg(F.count(F.lit(1)).alias("rentals"), F.min("start_date").alias("min_start"),
                      F.max("end_date").alias("max_end")).select(
        "rentals", "min_start", "max_end",
        (F.datediff("max_end", "min_start") + 1).cast("int").alias("window_days"))


RENTAL_OBSERVATION_WINDOW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rentals, min(start_date) AS min_start, max(end_date) AS max_end,
       CAST(datediff('day', min(start_date), max(end_date)) + 1 AS INTEGER) AS window_days
FROM rental_contract
"""


def payments_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Payment count, distinct rentals and amount per site and payment method.

    Methods are grouped ignoring case and surrounding blanks, and shown in
    their most frequent trimmed spelling (ties: lowest in binary order).
    """
    pay = (read_table(spark, root, "rental_payment").dropDuplicates(["payment_id"])
           .withColumn("_spelling", F.trim("method"))
           .withColumn("_key", F.upper(F.col("_spelling"))))
    totals = pay.groupBy("site", "_key").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.count_distinct("rental_id").alias("rentals"),
        F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    spelling = (pay.groupBy("site", "_key", "_spelling").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy("site", "_key")
                   .agg(F.min_by("_spelling", F.struct(-F.col("_n"), F.col("_spelling"))).alias("method")))
    return (totals.join(spelling, ["site", "_key"], "inner")
            .select("site", "method", "payment_count", "rentals", "total_amount"))


PAYMENTS_BY_SITE_SQL = """
WITH p AS (SELECT DISTINCT * FROM rental_payment),
k AS (SELECT *, trim(method) AS sp, upper(trim(method)) AS key FROM p),
sp AS (
  SELECT site, key, sp, count(*) AS n,
         row_number() OVER (PARTITION BY site, key ORDER BY count(*) DESC, sp) AS rn
  FROM k GROUP BY site, key, sp
)
SELECT k.site, sp.sp AS method, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(count(DISTINCT k.rental_id) AS BIGINT) AS rentals,
       CAST(sum(k.amount) AS DECIMAL(22,2)) AS total_amount
FROM k JOIN sp ON sp.site = k.site AND sp.key = k.key AND sp.rn = 1
GROUP BY k.site, sp.sp, k.key
"""


def top_vehicle_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle type, the vehicle(s) with the most accepted rentals, ties kept.

    Counts are per vehicle; the per-type maximum is a grouped aggregate
    joined back, so a type with very many vehicles is not sorted in one task.
    """
    acc = accepted_rentals_at(spark, root)
    vehicle = read_table(spark, root, "fleet_vehicle").select("vehicle_id", "vehicle_type")
    counts = acc.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("rentals_count"))
    per_vehicle = vehicle.join(counts, "vehicle_id", "left").select(
        "vehicle_type", "vehicle_id", F.coalesce("rentals_count", F.lit(0)).alias("rentals_count"))
    best = per_vehicle.groupBy("vehicle_type").agg(F.max("rentals_count").alias("_best"))
    return (per_vehicle.join(best, "vehicle_type")
            .where((F.col("rentals_count") == F.col("_best")) & (F.col("_best") > 0))
            .select("vehicle_type", "vehicle_id", "rentals_count"))


TOP_VEHICLE_PER_TYPE_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
c AS (SELECT vehicle_id, count(*) AS n FROM accepted GROUP BY 1),
pv AS (SELECT v.vehicle_type, v.vehicle_id, coalesce(c.n, 0) AS n FROM fleet_vehicle v LEFT JOIN c USING (vehicle_id)),
best AS (SELECT vehicle_type, max(n) AS b FROM pv GROUP BY 1)
SELECT pv.vehicle_type, pv.vehicle_id, CAST(pv.n AS BIGINT) AS rentals_count
FROM pv JOIN best USING (vehicle_type) WHERE pv.n = best.b AND best.b > 0
"""


def top_renters_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` renters with the largest accepted rental cost, ranked 1..k.

    Spend is summed per renter (the corporate account is one partial sum per
    task), the top ``k`` is taken per partition and merged, and ranks are
    numbered over those ``k`` rows only.
    """
    acc = accepted_rentals_at(spark, root)
    renter = read_table(spark, root, "renter").select("renter_id", "full_name")
    spend = acc.groupBy("renter_id").agg(F.sum("total_cost").cast(MONEY_SUM).alias("total_spend"))
    top = (spend.join(renter, "renter_id")
           .orderBy(F.col("total_spend").desc(), F.col("renter_id").asc()).limit(k))
    w = Window.orderBy(F.col("total_spend").desc(), F.col("renter_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "renter_id", "full_name",
                      "total_spend")


TOP_RENTERS_BY_SPEND_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
s AS (SELECT renter_id, sum(total_cost) AS t FROM accepted GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY s.t DESC, s.renter_id) AS INTEGER) AS rank, s.renter_id,
       r.full_name, CAST(s.t AS DECIMAL(22,2)) AS total_spend
FROM s JOIN renter r USING (renter_id)
ORDER BY rank LIMIT 10
"""


def status_drift(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Vehicles whose stored availability disagrees with accepted rentals on ``as_of``."""
    acc = accepted_rentals_at(spark, root, active_on("start_date", "end_date", as_of))
    active = acc.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_n"))
    vehicle = read_table(spark, root, "fleet_vehicle")
    key = F.upper(F.trim("status"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    drift = (F.when((key == "AVAILABLE") & (n > 0), F.lit("in_use_but_available"))
              .when((key == "UNAVAILABLE") & (n == 0), F.lit("idle_but_unavailable")))
    return (vehicle.join(active, "vehicle_id", "left")
            .select("vehicle_id", "status", n.alias("active_rentals"), drift.alias("drift"))
            .where(F.col("drift").isNotNull()))


STATUS_DRIFT_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
a AS (SELECT vehicle_id, count(*) AS n FROM accepted
      WHERE DATE '{DEFAULT_DAY}' BETWEEN start_date AND end_date GROUP BY 1),
x AS (
  SELECT v.vehicle_id, v.status, CAST(coalesce(a.n, 0) AS BIGINT) AS active_rentals,
         CASE WHEN upper(trim(v.status)) = 'AVAILABLE' AND coalesce(a.n, 0) > 0 THEN 'in_use_but_available'
              WHEN upper(trim(v.status)) = 'UNAVAILABLE' AND coalesce(a.n, 0) = 0 THEN 'idle_but_unavailable'
         END AS drift
  FROM fleet_vehicle v LEFT JOIN a USING (vehicle_id)
)
SELECT * FROM x WHERE drift IS NOT NULL
"""

# ---------------------------------------------------------------- renters


def renter_spend(spark: SparkSession, root: str) -> DataFrame:
    """Rentals and total cost per renter, summed where the rentals are.

    Rentals are aggregated per renter before the join, so only one row per
    renter crosses to the renter table; the corporate renter holding a tenth
    of all rentals becomes one partial sum per task.
    """
    rental = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    per = rental.groupBy("renter_id").agg(F.count(F.lit(1)).alias("rentals"),
                                          F.sum("total_cost").cast(MONEY_SUM).alias("total_cost"))
    renter = read_table(spark, root, "renter").select("renter_id", "full_name")
    return per.join(renter, "renter_id").select("renter_id", "full_name", "rentals", "total_cost")


RENTER_SPEND_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract)
SELECT n.renter_id, n.full_name, CAST(count(*) AS BIGINT) AS rentals,
       CAST(sum(r.total_cost) AS DECIMAL(22,2)) AS total_cost
FROM r JOIN renter n ON n.renter_id = r.renter_id
GROUP BY n.renter_id, n.full_name
"""


def renter_rental_costs(spark: SparkSession, root: str) -> DataFrame:
    """Each rental's cost beside its renter's name."""
    rental = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    renter = read_table(spark, root, "renter").select("renter_id", "full_name")
    return rental.join(renter, "renter_id").select("rental_id", "full_name", "total_cost")


RENTER_RENTAL_COSTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract)
SELECT r.rental_id, n.full_name, r.total_cost FROM r JOIN renter n ON n.renter_id = r.renter_id
"""


def rental_payment_detail(spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each payment with its renter's name, vehicle model and amount.

    ``tables`` may supply any of the four inputs from another site (for
    example a JDBC reader); the plan is the same whichever site they come
    from. Payments join rentals first (both shuffled on rental_id), then
    the two dimension tables.
    """
    t = dict(tables or {})
    pay = t.get("rental_payment", read_table(spark, root, "rental_payment"))
    rental = t.get("rental_contract", read_table(spark, root, "rental_contract"))
    renter = t.get("renter", read_table(spark, root, "renter"))
    vehicle = t.get("fleet_vehicle", read_table(spark, root, "fleet_vehicle"))
    # Re-sent payments and rentals are copies sharing their id; renter and
    # vehicle ids are unique. Dropping copies by id keeps the scans narrow.
    return (drop_copies(pay, "payment_id", "rental_id", "amount")
            .join(drop_copies(rental, "rental_id", "renter_id", "vehicle_id"), "rental_id")
            .join(renter.select("renter_id", "full_name"), "renter_id")
            .join(vehicle.select("vehicle_id", "model"), "vehicle_id")
            .select("payment_id", "rental_id", "full_name", "model", "amount"))


RENTAL_PAYMENT_DETAIL_SQL = """
WITH p AS (SELECT DISTINCT * FROM rental_payment), r AS (SELECT DISTINCT * FROM rental_contract),
n AS (SELECT DISTINCT * FROM renter), v AS (SELECT DISTINCT * FROM fleet_vehicle)
SELECT p.payment_id, p.rental_id, n.full_name, v.model, p.amount
FROM p JOIN r ON r.rental_id = p.rental_id JOIN n ON n.renter_id = r.renter_id
JOIN v ON v.vehicle_id = r.vehicle_id
"""


def active_prescriptions(spark: SparkSession, root: str,
                         as_of: dt.datetime = DEFAULT_MOMENT) -> DataFrame:
    """Prescriptions in effect at ``as_of``: started, and ongoing or not yet ended."""
    rx = read_table(spark, root, "prescription")
    t = F.lit(as_of).cast("timestamp_ntz")
    return rx.where(F.col("start_at").isNotNull() & (F.col("start_at") <= t)
                    & (F.col("end_at").isNull() | (F.col("end_at") >= t)))


ACTIVE_PRESCRIPTIONS_SQL = """
SELECT * FROM prescription
WHERE start_at IS NOT NULL AND start_at <= TIMESTAMP '2025-09-15 12:00:00'
  AND (end_at IS NULL OR end_at >= TIMESTAMP '2025-09-15 12:00:00')
"""

# ---------------------------------------------------------------- seasonality and service gaps


# One month's share of a rental: days rented, whether it started, payments and their sum.
_MONTH_CELL = "struct<month:date,days:bigint,started:bigint,n:bigint,amount:decimal(22,2)>"


def rental_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar month and vehicle type: rented days falling in the month,
    rentals starting in it, payments received in it and their sum.

    A rental that spans months gives each month its own share of days;
    a payment counts in the month it was made, whenever the rental ran.
    Vehicle types are trimmed and upper-cased so that spellings of one type
    fall together.

    The rental table is scanned once. Payments are summed per (rental,
    month) and gathered per rental (at most one entry per month, however
    many payments), joined to the rentals on the rental id both sides are
    already partitioned by, and each rental then emits one cell per month it
    covers and per month it was paid in. Cells are summed per (vehicle,
    month), so a heavily rented vehicle is one partial sum per task, and only
    then joined to the vehicle table for the type.
    """
    acc = accepted_rentals_at(spark, root).select("rental_id", "vehicle_id", "start_date", "end_date")
    pay = drop_copies(read_table(spark, root, "rental_payment").where(F.col("amount") >= 0),
                      "payment_id", "rental_id", "amount", "paid_at")
    paid = (pay.groupBy("rental_id", F.trunc(F.to_date("paid_at"), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(MONEY_SUM).alias("amount"))
               .groupBy("rental_id").agg(F.collect_list(F.struct("month", "n", "amount")).alias("_paid")))

    def cell(month, days, started, n, amount):
        return F.struct(month.alias("month"), days.cast("long").alias("days"),
                        started.cast("long").alias("started"), n.cast("long").alias("n"),
                        amount.cast(MONEY_SUM).alias("amount"))

    first = F.trunc("start_date", "month")
    zero, none = F.lit(0), F.lit(0).cast(MONEY_SUM)
    rented = F.transform(month_slices("start_date", "end_date"),
                         lambda m: cell(m["month"], m["days"], (m["month"] == first).cast("int"), zero, none))
    payments = F.transform(F.col("_paid"), lambda p: cell(p["month"], zero, zero, p["n"], p["amount"]))
    cells = F.concat(rented, F.coalesce(payments, F.array().cast(f"array<{_MONTH_CELL}>")))
    per_vehicle = (acc.join(paid, "rental_id", "left")
                      .select("vehicle_id", F.explode(cells).alias("c"))
                      .groupBy("vehicle_id", F.col("c.month").alias("month"))
                      .agg(F.sum("c.days").alias("_days"), F.sum("c.started").alias("_started"),
                           F.sum("c.n").alias("_n"), F.sum("c.amount").alias("_amount")))
    vehicle = read_table(spark, root, "fleet_vehicle").select(
        "vehicle_id", F.upper(F.trim("vehicle_type")).alias("vehicle_type"))
    return (per_vehicle.join(vehicle, "vehicle_id")
            .groupBy("month", "vehicle_type")
            .agg(F.sum("_days").cast("long").alias("rental_days"),
                 F.sum("_started").cast("long").alias("rentals_started"),
                 F.sum("_n").cast("long").alias("payments"),
                 F.sum("_amount").cast(MONEY_SUM).alias("revenue"))
            .orderBy("month", "vehicle_type"))


RENTAL_REVENUE_BY_MONTH_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL}, {ACCEPTED_PAYMENTS_SQL},
vt AS (SELECT vehicle_id, upper(trim(vehicle_type)) AS vehicle_type FROM fleet_vehicle),
slices AS (
  SELECT a.vehicle_id, CAST(m.month AS DATE) AS month, a.start_date, a.end_date
  FROM accepted a,
       LATERAL (SELECT unnest(generate_series(date_trunc('month', a.start_date),
                                              date_trunc('month', a.end_date), INTERVAL 1 MONTH)) AS month) m
),
days AS (
  SELECT vt.vehicle_type, s.month,
         sum(datediff('day', greatest(s.start_date, s.month), least(s.end_date, last_day(s.month))) + 1) AS d,
         sum(CASE WHEN s.month = CAST(date_trunc('month', s.start_date) AS DATE) THEN 1 ELSE 0 END) AS started
  FROM slices s JOIN vt USING (vehicle_id) GROUP BY 1, 2
),
money AS (
  SELECT vt.vehicle_type, CAST(date_trunc('month', p.paid_at) AS DATE) AS month,
         count(*) AS n, sum(p.amount) AS amt
  FROM paid p JOIN accepted a USING (rental_id) JOIN vt ON vt.vehicle_id = a.vehicle_id GROUP BY 1, 2
)
SELECT coalesce(d.month, m.month) AS month, coalesce(d.vehicle_type, m.vehicle_type) AS vehicle_type,
       CAST(coalesce(d.d, 0) AS BIGINT) AS rental_days, CAST(coalesce(d.started, 0) AS BIGINT) AS rentals_started,
       CAST(coalesce(m.n, 0) AS BIGINT) AS payments, CAST(coalesce(m.amt, 0) AS DECIMAL(22,2)) AS revenue
FROM days d FULL JOIN money m ON d.month = m.month AND d.vehicle_type = m.vehicle_type
ORDER BY 1, 2
"""


def job_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day with accepted maintenance work: the jobs and cost
    of that day, the vehicle's previous service day and the days since it
    (NULL on a vehicle's first day). Long gaps point at vehicles overdue for
    service.

    Jobs are first summed per (vehicle, day); the previous day then comes from
    an ordered scan that splits each vehicle's days into date ranges, so a
    vehicle holding most of the jobs is not a single task.
    """
    per_day = (accepted_jobs_at(spark, root).groupBy("vehicle_id", "job_date")
               .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cost").cast(MONEY_SUM).alias("cost"))
               .withColumn("_day", F.unix_date("job_date").cast("long")))
    with_prev = previous_value(per_day, ["vehicle_id"], "_day", F.col("job_date"), "previous_job_date")
    return with_prev.select("vehicle_id", "job_date", F.col("jobs").cast("long").alias("jobs"), "cost",
                            "previous_job_date",
                            F.datediff("job_date", "previous_job_date").alias("gap_days"))


JOB_GAP_DAYS_SQL = f"""
WITH {ACCEPTED_JOBS_SQL},
d AS (SELECT vehicle_id, job_date, count(*) AS jobs, sum(cost) AS cost FROM jobs GROUP BY 1, 2)
SELECT vehicle_id, job_date, CAST(jobs AS BIGINT) AS jobs, CAST(cost AS DECIMAL(22,2)) AS cost,
       lag(job_date) OVER w AS previous_job_date,
       CAST(datediff('day', lag(job_date) OVER w, job_date) AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY vehicle_id ORDER BY job_date)
"""
