"""What held when: idle stretches of vehicles, versions of rentals, running
balances of renters and overlapping courses of one medicine.

Ordered scans split a key's rows into ranges, so that a renter or a rental
holding a third of all rows isn't a single task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotlens.operators.changes import applicable, distinct_changes, image_of
from depotlens.operators.intervals import merge_ranges
from depotlens.operators.ordered import previous_value, running_latest, running_sums
from depotlens.plans.checks import prescription_failures
from depotlens.plans.common import accepted_rentals_at, free_path, out_folder
from depotlens.plans.sql_common import ACCEPTED_RENTALS_SQL
from depotlens.session import new_work_dir
from depotlens.sources.schemas import IMAGE_FIELDS
from depotlens.sources.tables import drop_copies, read_table, write_and_read, write_table

# No vehicle is free after this day.
LAST_DAY = dt.date(9999, 12, 31)


def vehicle_idle_periods(spark: SparkSession, root: str) -> DataFrame:
    """The longest runs of days on which no accepted rental covers a vehicle,
    within the days from the first start to the last end of all rentals.

    Rentals are first reduced to one row for each vehicle and start day, so
    what is put in order per vehicle is bounded by the days of the calendar.
    A closing row on the day after the window ends each vehicle's last run.
    """
    acc = accepted_rentals_at(spark, root)
    window = acc.agg(F.struct(F.min("start_date").alias("first"), F.max("end_date").alias("last"))).scalar()
    busy = acc.groupBy("vehicle_id", "start_date").agg(F.max("end_date").alias("end_date"))
    after = F.date_add(F.col("_w.last"), 1)
    closing = read_table(spark, root, "fleet_vehicle").select("vehicle_id", window.alias("_w")).select(
        "vehicle_id", after.alias("start_date"), after.alias("end_date"))
    earlier = Window.partitionBy("vehicle_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    spans = (busy.unionByName(closing).withColumn("_busy_to", F.max("end_date").over(earlier))
             .withColumn("_w", window))
    idle_from = F.coalesce(F.date_add("_busy_to", 1), F.col("_w.first"))
    return (spans.select("vehicle_id", idle_from.alias("idle_from"), F.date_sub("start_date", 1).alias("idle_to"))
            .where(F.col("idle_from") <= F.col("idle_to"))
            .withColumn("idle_days", F.datediff("idle_to", "idle_from") + 1))


VEHICLE_IDLE_PERIODS_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
win AS (SELECT min(start_date) AS lo, max(end_date) AS hi FROM accepted),
days AS (SELECT v.vehicle_id, CAST(unnest(generate_series(win.lo, win.hi, INTERVAL 1 DAY)) AS DATE) AS d
         FROM fleet_vehicle v CROSS JOIN win),
idle AS (SELECT vehicle_id, d FROM days WHERE NOT EXISTS (
           SELECT 1 FROM accepted a WHERE a.vehicle_id = days.vehicle_id AND days.d BETWEEN a.start_date AND a.end_date)),
runs AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY vehicle_id ORDER BY d) AS INTEGER) AS run FROM idle)
SELECT vehicle_id, min(d) AS idle_from, max(d) AS idle_to, CAST(count(*) AS INTEGER) AS idle_days
FROM runs GROUP BY vehicle_id, run
"""


def rental_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each rental, with the changes that opened and ended it.

    The stored row comes first, then each applicable change in seq order. Only
    rows that alter the rental are boundaries: each one that leaves a rental
    opens a version, and the next boundary ends it.
    """
    stored = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"]).select(
        "rental_id", F.lit(None).cast("long").alias("seq"), image_of().alias("image"))
    changes = applicable(distinct_changes(read_table(spark, root, "rental_change"))).select(
        "rental_id", "seq", F.when(F.col("op") != "D", image_of("after")).alias("image"))
    # The stored row lies before every seq, whichever long values these have.
    at = F.coalesce(F.col("seq").cast("decimal(20,0)"), F.lit(Decimal(-10**19)).cast("decimal(20,0)"))
    states = previous_value(stored.unionByName(changes).withColumn("_at", at), ["rental_id"], "_at",
                            F.col("image"), "_before")
    bounds = (states.where(~F.col("image").eqNullSafe(F.col("_before")))
              .withColumn("_there", F.col("image").isNotNull().cast("int")).drop("_before"))
    numbered = running_sums(bounds, ["rental_id"], "_at", {"version": "_there"})
    ended = previous_value(numbered.withColumn("_back", -F.col("_at")), ["rental_id"], "_back", F.col("seq"), "to_seq")
    return ended.where(F.col("image").isNotNull()).select(
        "rental_id", F.col("version").cast("int").alias("version"), F.col("seq").alias("from_seq"), "to_seq",
        *[F.col(f"image.{f}").alias(f) for f in IMAGE_FIELDS])


RENTAL_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM rental_change),
e AS (
  SELECT DISTINCT rental_id, NULL::BIGINT AS seq, true AS there, renter_id, vehicle_id, staff_id, start_date, end_date,
         total_cost FROM rental_contract
  UNION ALL
  SELECT rental_id, seq, op <> 'D', after.renter_id, after.vehicle_id, after.staff_id, after.start_date,
         after.end_date, after.total_cost
  FROM ch WHERE (op IN ('I', 'U') AND after IS NOT NULL) OR (op = 'D' AND before IS NOT NULL)
),
i AS (SELECT rental_id, seq, there, CASE WHEN there THEN {'renter_id': renter_id, 'vehicle_id': vehicle_id,
             'staff_id': staff_id, 'start_date': start_date, 'end_date': end_date, 'total_cost': total_cost} END AS img
      FROM e),
p AS (SELECT *, lag(img) OVER w AS prev_img, coalesce(lag(there) OVER w, false) AS prev_there
      FROM i WINDOW w AS (PARTITION BY rental_id ORDER BY seq NULLS FIRST)),
b AS (SELECT * FROM p WHERE there <> prev_there OR (there AND img IS DISTINCT FROM prev_img)),
v AS (SELECT *, lead(seq) OVER w AS to_seq, sum(CASE WHEN there THEN 1 ELSE 0 END) OVER w AS version
      FROM b WINDOW w AS (PARTITION BY rental_id ORDER BY seq NULLS FIRST))
SELECT rental_id, CAST(version AS INTEGER) AS version, seq AS from_seq, to_seq, img.renter_id, img.vehicle_id,
       img.staff_id, img.start_date, img.end_date, img.total_cost
FROM v WHERE there
"""


def renter_statements(spark: SparkSession, root: str) -> DataFrame:
    """Charges and payments of each renter in order of time, with the balance
    owed after each; at one moment charges come before payments."""
    rentals = drop_copies(read_table(spark, root, "rental_contract"), "rental_id", "renter_id", "total_cost", "booked_at")
    payments = drop_copies(read_table(spark, root, "rental_payment"), "payment_id", "rental_id", "amount", "paid_at")
    charges = rentals.select(
        "renter_id", F.col("booked_at").alias("entry_at"), F.lit("charge").alias("kind"), "rental_id",
        F.lit(None).cast("long").alias("payment_id"),
        F.coalesce("total_cost", F.lit(0)).cast("decimal(13,2)").alias("amount"))
    paid = payments.join(rentals.select("rental_id", "renter_id"), "rental_id").select(
        "renter_id", F.col("paid_at").alias("entry_at"), F.lit("payment").alias("kind"), "rental_id", "payment_id",
        (-F.col("amount")).cast("decimal(13,2)").alias("amount"))
    entries = charges.unionByName(paid).withColumns(
        {"_at": F.struct("entry_at", "kind", "rental_id", "payment_id"), "_one": F.lit(1)})
    return running_sums(entries, ["renter_id"], "_at", {"entry_no": "_one", "balance": "amount"}).select(
        "renter_id", F.col("entry_no").cast("long").alias("entry_no"), "entry_at", "kind", "rental_id", "payment_id",
        "amount", F.col("balance").cast("decimal(23,2)").alias("balance"))


RENTER_STATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract), p AS (SELECT DISTINCT * FROM rental_payment),
e AS (
  SELECT renter_id, booked_at AS entry_at, 'charge' AS kind, rental_id, NULL::BIGINT AS payment_id,
         coalesce(total_cost, 0) AS amount FROM r
  UNION ALL
  SELECT r.renter_id, p.paid_at, 'payment', p.rental_id, p.payment_id, -p.amount FROM p JOIN r ON r.rental_id = p.rental_id
)
SELECT renter_id, row_number() OVER w AS entry_no, entry_at, kind, rental_id, payment_id,
       CAST(amount AS DECIMAL(13,2)) AS amount, CAST(sum(amount) OVER w AS DECIMAL(23,2)) AS balance
FROM e WINDOW w AS (PARTITION BY renter_id ORDER BY entry_at, kind, rental_id, payment_id ROWS UNBOUNDED PRECEDING)
"""


def offset_overpayments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Pay what renters owe on some rentals with what they overpaid on others, oldest first.

    Laid end to end, a renter's credits cover one stretch of money and the
    debts another. Where a credit and a debt lie side by side, the one pays the
    other. Writes the balance left on every rental and returns the amounts passed.
    """
    out = out_folder(spark, "offset_overpayments", out_dir)
    rentals = drop_copies(read_table(spark, root, "rental_contract"), "rental_id", "renter_id", "total_cost", "booked_at")
    payments = drop_copies(read_table(spark, root, "rental_payment"), "payment_id", "rental_id", "amount")
    paid = payments.groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    balance = (F.coalesce("total_cost", F.lit(0)) - F.coalesce("paid", F.lit(0))).cast("decimal(23,2)")
    balances = write_and_read(spark, rentals.join(paid, "rental_id", "left").select(
        "rental_id", "renter_id", "booked_at", balance.alias("balance")), new_work_dir(spark, "balances"))
    nothing = F.lit(0).cast("decimal(23,2)")
    sides = balances.where("balance <> 0").withColumns({
        "_at": F.struct("booked_at", "rental_id"), "credit": F.greatest(-F.col("balance"), nothing),
        "debt": F.greatest(F.col("balance"), nothing)})
    laid = running_sums(sides, ["renter_id"], "_at", {"credits": "credit", "debts": "debt"})
    owed = F.col("balance") > 0
    end = F.when(owed, F.col("debts")).otherwise(F.col("credits")).cast("decimal(28,2)")
    stretch = F.struct((end - F.abs("balance")).cast("decimal(28,2)").alias("start"), end.alias("end"), "rental_id")
    starts = laid.select("renter_id", F.when(~owed, stretch).alias("credit"), F.when(owed, stretch).alias("debt"),
                         F.struct(stretch["start"].alias("start"), owed.alias("owed")).alias("_at"))
    # At each start, the credit and the debt that began last lie side by side, up to where the first of them ends.
    met = running_latest(starts, ["renter_id"], "_at", {"from": "credit", "to": "debt"})
    amount = F.least("from.end", "to.end") - F.col("_at.start")
    passed = write_and_read(spark, met.where(F.col("from").isNotNull() & F.col("to").isNotNull() & (amount > 0)).select(
        "renter_id", F.col("from.rental_id").alias("credit_rental_id"), F.col("to.rental_id").alias("debt_rental_id"),
        amount.cast("decimal(23,2)").alias("amount")), free_path(spark, f"{out}/passed"))
    moved = (passed.select(F.col("credit_rental_id").alias("rental_id"), "amount")
             .unionByName(passed.select(F.col("debt_rental_id").alias("rental_id"), (-F.col("amount")).alias("amount")))
             .groupBy("rental_id").agg(F.sum("amount").alias("moved")))
    write_table(balances.join(moved, "rental_id", "left").select(
        "rental_id", "renter_id", (F.col("balance") + F.coalesce("moved", F.lit(0))).cast("decimal(23,2)").alias("balance")),
        free_path(spark, f"{out}/rental_balance"))
    return passed


OFFSET_OVERPAYMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract),
p AS (SELECT rental_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM rental_payment) GROUP BY 1),
b AS (SELECT r.rental_id, renter_id, booked_at, coalesce(total_cost, 0) - coalesce(paid, 0) AS balance
      FROM r LEFT JOIN p ON p.rental_id = r.rental_id),
laid AS (SELECT *, sum(abs(balance)) OVER (PARTITION BY renter_id, balance > 0 ORDER BY booked_at, rental_id
                                           ROWS UNBOUNDED PRECEDING) AS upto
         FROM b WHERE balance <> 0)
SELECT c.renter_id, c.rental_id AS credit_rental_id, d.rental_id AS debt_rental_id,
       CAST(least(c.upto, d.upto) - greatest(c.upto - abs(c.balance), d.upto - d.balance) AS DECIMAL(23,2)) AS amount
FROM laid c JOIN laid d ON c.renter_id = d.renter_id AND c.balance < 0 AND d.balance > 0
WHERE least(c.upto, d.upto) > greatest(c.upto - abs(c.balance), d.upto - d.balance)
"""


def peak_medication_dose(spark: SparkSession, root: str) -> DataFrame:
    """The highest dose of one medicine that a patient's accepted prescriptions
    add up to at one moment, and the first moment at which they do.

    The sum in effect only rises when a course starts, so it is taken at the
    starts: all that has started by then less what ended before. A course that
    ends at the moment another starts still counts.
    """
    rx = prescription_failures(read_table(spark, root, "prescription"))
    rx = rx.where((F.size("failed_rules") == 0) & F.col("dose_mg").isNotNull() & F.col("start_at").isNotNull()).select(
        "patient_id", F.upper(F.trim("med_name")).alias("medicine"), "dose_mg", "start_at", "end_at")
    edges = F.array(F.struct(F.col("start_at").alias("moment"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                    F.struct(F.col("end_at").alias("moment"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    keys = ["patient_id", "medicine"]
    moments = (rx.select(*keys, "dose_mg", F.explode(edges).alias("e")).where(F.col("e.moment").isNotNull())
               .groupBy(*keys, F.col("e.moment").alias("moment"))
               .agg(F.sum("e.starts").alias("starts"), F.sum(F.col("dose_mg") * F.col("e.ends")).alias("ending"),
                    F.sum(F.col("dose_mg") * (F.col("e.starts") - F.col("e.ends"))).alias("change")))
    summed = running_sums(moments, keys, "moment", {"after": "change"})
    in_effect = (F.col("after") + F.col("ending")).cast("decimal(20,2)")
    peak = F.min(F.struct((-in_effect).alias("minus"), "moment"))  # the highest sum, then the earliest moment
    return (summed.where(F.col("starts") > 0).groupBy(*keys)
            .agg(F.sum("starts").cast("long").alias("courses"), peak.alias("_p"))
            .select(*keys, "courses", (-F.col("_p.minus")).cast("decimal(20,2)").alias("peak_dose_mg"),
                    F.col("_p.moment").alias("peak_from")))


PEAK_MEDICATION_DOSE_SQL = """
WITH ok AS (
  SELECT patient_id, upper(trim(med_name)) AS medicine, dose_mg, start_at, end_at FROM prescription
  WHERE patient_id IS NOT NULL AND med_name <> '' AND length(med_name) <= 80 AND dose_mg BETWEEN 0 AND 9999.99
    AND start_at IS NOT NULL AND (end_at IS NULL OR end_at >= start_at)
),
s AS (SELECT DISTINCT patient_id, medicine, start_at AS t FROM ok),
x AS (SELECT s.patient_id, s.medicine, s.t, sum(ok.dose_mg) AS dose FROM s JOIN ok
        ON ok.patient_id = s.patient_id AND ok.medicine = s.medicine AND ok.start_at <= s.t
       AND (ok.end_at IS NULL OR ok.end_at >= s.t) GROUP BY 1, 2, 3),
n AS (SELECT patient_id, medicine, count(*) AS n FROM ok GROUP BY 1, 2),
m AS (SELECT patient_id, medicine, max(dose) AS peak FROM x GROUP BY 1, 2)
SELECT patient_id, medicine, any_value(n.n) AS courses, CAST(any_value(m.peak) AS DECIMAL(20,2)) AS peak_dose_mg,
       min(x.t) AS peak_from
FROM x JOIN m USING (patient_id, medicine) JOIN n USING (patient_id, medicine) WHERE x.dose = m.peak
GROUP BY patient_id, medicine
"""


def clear_service_clashes(spark: SparkSession, root: str, as_of: dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Move service jobs that fall on rented days of their vehicle to the first free day after.

    Jobs before ``as_of`` (default: the earliest job) are done and stay. A vehicle
    that is never free again keeps its job's date, reported as a null new date.
    Stores the next job table and returns the clashing jobs with both dates.
    """
    out = out_folder(spark, "clear_service_clashes", out_dir)
    job = read_table(spark, root, "service_job")
    taken = merge_ranges(accepted_rentals_at(spark, root), "vehicle_id", "start_date", "end_date")
    open_ = job if as_of is None else job.where(F.col("job_date") >= F.lit(as_of))
    # One row for each vehicle and day with jobs, put in order among the stretches of rented days. These never
    # share a day, so only the one that began last can hold the day of a job.
    days = open_.select(F.col("vehicle_id").alias("key"), F.col("job_date").alias("start"), F.lit(None).cast("date").alias("end"),
                        F.lit(True).alias("job")).distinct()
    upto = F.max("end").over(Window.partitionBy("key").orderBy("start"))
    free = F.when(F.col("upto") < F.lit(LAST_DAY), F.date_add("upto", 1))
    clashes = (taken.withColumn("job", F.lit(False)).unionByName(days).withColumn("upto", upto).where(F.col("job") & (F.col("upto") >= F.col("start")))
               .select(F.col("key").alias("_vehicle"), F.col("start").alias("_day"), free.alias("_free"), F.lit(True).alias("_clash")))
    moved = job.join(clashes, (F.col("vehicle_id") == F.col("_vehicle")) & (F.col("job_date") == F.col("_day")), "left")
    moved = write_and_read(spark, moved, new_work_dir(spark, "moved"))
    write_table(moved.withColumn("job_date", F.coalesce("_free", "job_date")).select(*job.columns), free_path(spark, f"{out}/service_job"))
    return moved.where("_clash").select("job_id", "vehicle_id", F.col("job_date").alias("old_date"), F.col("_free").alias("new_date"))


CLEAR_SERVICE_CLASHES_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
f AS (SELECT vehicle_id, start_date AS s, end_date AS e, coalesce(start_date > max(end_date) OVER (
        PARTITION BY vehicle_id ORDER BY start_date, end_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, true) AS fresh
      FROM accepted),
g AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS stretch FROM f),
p AS (SELECT vehicle_id, min(s) AS s, max(e) AS e FROM g GROUP BY vehicle_id, stretch)
SELECT j.job_id, j.vehicle_id, j.job_date AS old_date, CASE WHEN p.e < DATE '9999-12-31' THEN p.e + 1 END AS new_date
FROM service_job j JOIN p ON p.vehicle_id = j.vehicle_id AND j.job_date BETWEEN p.s AND p.e
"""
