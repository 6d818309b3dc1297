"""Jobs driven by the rental change log and by direct table edits.

The change log is applied as a set: re-delivered seqs collapse to one change,
the last applicable change of each rental decides its next row, and
availability follows the per-change trigger rules through an ordered scan.
Each job writes the next version of the tables it changes to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.dates import active_on
from depotlens.operators.changes import (
    apply_change_log,
    apply_last_changes,
    distinct_changes,
    fields_differ,
    last_change_per_rental,
    number_inserts,
    snapshot_diff,
)
from depotlens.operators.ordered import running_aggregate
from depotlens.operators.sites import conflicting, merge_increments
from depotlens.operators.status import final_status, flag_in_service, status_writes
from depotlens.plans.common import DEFAULT_AUDIT_TIME, DEFAULT_DAY, free_path, out_folder
from depotlens.session import new_work_dir
from depotlens.sources.schemas import IMAGE_FIELDS, MONEY, MONEY_SUM
from depotlens.sources.tables import read_table, write_and_read, write_table


def _stored_rentals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return distinct_changes(read_table(spark, root, "rental_change"))


def _id_frame(spark: SparkSession, ids, col: str) -> DataFrame | None:
    """Turn a list of ids or a one-column DataFrame into a DataFrame of ``col``."""
    if ids is None:
        return None
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(col)).distinct()
    return spark.createDataFrame([(int(i),) for i in ids], f"{col} long").distinct()


# ---------------------------------------------------------------- next versions


def rental_table_after_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the change log into the rental table and store its next version.

    Versions are written below ``<out>/versions`` and a progress table
    records the last applied seq, so a rerun against the same ``out_dir``
    starts from the latest version and applies only newer changes. No
    version is ever written over a path the job reads, and one that a stopped
    run left without progress is passed over. A rental that is deleted and
    inserted again keeps its stored ``booked_at``.
    """
    out = out_folder(spark, "rental_table_after_changes", out_dir)
    changes = _changes(spark, root)
    try:
        progress = spark.read.parquet(f"{out}/progress")
        version, done, last_seq = progress.agg(F.max_by("path", "version"), F.max("version"), F.max("last_seq")).first()
    except AnalysisException:
        version, done, last_seq = None, None, None
    if version is None:
        base = _stored_rentals(spark, root)
    else:
        base = spark.read.parquet(version)
        changes = changes.where(F.col("seq") > F.lit(last_seq))
    nxt = apply_change_log(base, changes)
    if version is not None:
        booked = _stored_rentals(spark, root).select("rental_id", F.col("booked_at").alias("_booked"))
        nxt = nxt.join(booked, "rental_id", "left").withColumn("booked_at", F.coalesce("booked_at", "_booked")).select(*nxt.columns)
    path = free_path(spark, f"{out}/versions/rentals")
    stored = write_and_read(spark, nxt, path)
    applied = changes.agg(F.max("seq").alias("last_seq")).select(
        F.lit(path).alias("path"), F.lit((done or 0) + 1).alias("version"),
        F.coalesce("last_seq", F.lit(last_seq).cast("long")).alias("last_seq"))
    write_table(applied, f"{out}/progress", mode="append")
    return stored


# Shared SQL: the log reduced to each rental's last applicable change.
LAST_CHANGE_SQL = """
ch AS (SELECT DISTINCT ON (seq) * FROM rental_change),
app AS (SELECT * FROM ch WHERE (op IN ('I', 'U') AND after IS NOT NULL) OR (op = 'D' AND before IS NOT NULL)),
last AS (SELECT rental_id, arg_max(op, seq) AS op, arg_max(after, seq) AS a FROM app GROUP BY rental_id),
old AS (SELECT DISTINCT * FROM rental_contract),
new AS (
  SELECT coalesce(o.rental_id, l.rental_id) AS rental_id,
         CASE WHEN l.op IS NULL THEN o.renter_id ELSE l.a.renter_id END AS renter_id,
         CASE WHEN l.op IS NULL THEN o.vehicle_id ELSE l.a.vehicle_id END AS vehicle_id,
         CASE WHEN l.op IS NULL THEN o.staff_id ELSE l.a.staff_id END AS staff_id,
         CASE WHEN l.op IS NULL THEN o.start_date ELSE l.a.start_date END AS start_date,
         CASE WHEN l.op IS NULL THEN o.end_date ELSE l.a.end_date END AS end_date,
         CASE WHEN l.op IS NULL THEN o.total_cost ELSE l.a.total_cost END AS total_cost,
         o.booked_at
  FROM old o FULL OUTER JOIN last l ON o.rental_id = l.rental_id
  WHERE l.op IS NULL OR l.op <> 'D'
)"""

RENTAL_TABLE_AFTER_CHANGES_SQL = f"WITH {LAST_CHANGE_SQL}\nSELECT * FROM new"


def _payments_left(spark: SparkSession, root: str, last: DataFrame) -> DataFrame:
    """Payments without those of stored rentals that their last change deletes."""
    deleted = (last.where(F.col("last_op") == "D").select("rental_id")
               .join(read_table(spark, root, "rental_contract").select("rental_id"), "rental_id", "left_semi"))
    pay = read_table(spark, root, "rental_payment").dropDuplicates(["payment_id"])
    return pay.join(deleted, "rental_id", "left_anti").select(*pay.columns)


def payments_after_changes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Payments left once rentals deleted by the log take their payments with them.

    Payments of rentals that never existed stay; the next payment table is
    written and returned as stored.
    """
    out = out_folder(spark, "payments_after_changes", out_dir)
    left = _payments_left(spark, root, last_change_per_rental(_changes(spark, root)))
    return write_and_read(spark, left, f"{out}/rental_payment")


PAYMENTS_AFTER_CHANGES_SQL = f"""
WITH {LAST_CHANGE_SQL},
deleted AS (SELECT rental_id FROM old EXCEPT SELECT rental_id FROM new)
SELECT DISTINCT * FROM rental_payment WHERE rental_id NOT IN (SELECT rental_id FROM deleted)
"""


def rental_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Rental rows inserted, deleted or updated between the stored table and
    its version after the change log; a change undone later gives no row.

    Only rentals that the log names can differ, so only these are compared.
    """
    last = last_change_per_rental(_changes(spark, root))
    named = (read_table(spark, root, "rental_contract").join(last.select("rental_id"), "rental_id", "left_semi")
             .dropDuplicates(["rental_id"]))
    return snapshot_diff(named, apply_last_changes(named, last))


RENTAL_SNAPSHOT_DIFF_SQL = f"""
WITH {LAST_CHANGE_SQL},
o AS (SELECT rental_id, {{'renter_id': renter_id, 'vehicle_id': vehicle_id, 'staff_id': staff_id,
       'start_date': start_date, 'end_date': end_date, 'total_cost': total_cost}} AS img FROM old),
n AS (SELECT rental_id, {{'renter_id': renter_id, 'vehicle_id': vehicle_id, 'staff_id': staff_id,
       'start_date': start_date, 'end_date': end_date, 'total_cost': total_cost}} AS img FROM new)
SELECT coalesce(o.rental_id, n.rental_id) AS rental_id,
       CASE WHEN o.rental_id IS NULL THEN 'insert' WHEN n.rental_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.img AS before, n.img AS after
FROM o FULL OUTER JOIN n ON o.rental_id = n.rental_id
WHERE o.rental_id IS NULL OR n.rental_id IS NULL OR o.img IS DISTINCT FROM n.img
"""


def number_new_rentals(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    """Gap-free new ids for the log's inserts in seq order, after ``last_id``
    (default: the largest stored rental id, taken as a scalar subquery)."""
    start = (F.lit(last_id) if last_id is not None
             else read_table(spark, root, "rental_contract").agg(F.max("rental_id")).scalar())
    inserts = _changes(spark, root).where(F.col("op") == "I").select("seq", "rental_id")
    return number_inserts(inserts, start).select("seq", "rental_id", "new_rental_id")


NUMBER_NEW_RENTALS_SQL = """
WITH ins AS (SELECT DISTINCT ON (seq) seq, rental_id FROM rental_change WHERE op = 'I')
SELECT seq, rental_id, (SELECT max(rental_id) FROM rental_contract) + row_number() OVER (ORDER BY seq) AS new_rental_id
FROM ins
"""


def append_logged_rentals(spark: SparkSession, root: str, last_id: int | None = None,
                          as_of: dt.datetime = DEFAULT_AUDIT_TIME, out_dir: str | None = None) -> DataFrame:
    """Append the log's new rentals to the rental table under new sequential ids.

    Omitted columns take defaults (booked_at = ``as_of``); explicit NULLs in
    the after image stay NULL. The target starts as a copy of the stored
    table. A rerun with the same ``last_id`` appends nothing new; an id that
    another rental already has is an error, and nothing is appended.
    """
    out = out_folder(spark, "append_logged_rentals", out_dir)
    start = (F.lit(last_id) if last_id is not None
             else read_table(spark, root, "rental_contract").agg(F.max("rental_id")).scalar())
    inserts = (_changes(spark, root).where((F.col("op") == "I") & F.col("after").isNotNull())
               .select("seq", "after"))
    rows = (number_inserts(inserts, start, "rental_id")
            .select("rental_id", *[F.col(f"after.{f}").alias(f) for f in IMAGE_FIELDS],
                    F.lit(as_of).cast("timestamp_ntz").alias("booked_at")))
    rows = write_and_read(spark, rows, new_work_dir(spark, "staged"))
    target = f"{out}/rental_contract"
    try:
        existing = spark.read.parquet(target)
    except AnalysisException:
        write_table(read_table(spark, root, "rental_contract"), target)
        existing = spark.read.parquet(target)
    # A rerun comes later, so the time of booking tells nothing.
    logged = F.struct(*[c for c in rows.columns if c != "booked_at"])
    old = existing.select("rental_id", logged.alias("_old"))
    taken = rows.withColumn("_new", logged).join(old, "rental_id").where("not (_new <=> _old)")
    if clash := taken.select("rental_id").first():
        raise ValueError(f"rental id {clash[0]} is taken by another rental; last_id is too low")
    fresh = write_and_read(spark, rows.join(existing.select("rental_id"), "rental_id", "left_anti")
                           .select(*rows.columns), new_work_dir(spark, "fresh"))
    write_table(fresh, target, mode="append")
    return spark.read.parquet(target).join(rows.select("rental_id"), "rental_id", "left_semi").select(*rows.columns)


APPEND_LOGGED_RENTALS_SQL = """
WITH ins AS (SELECT DISTINCT ON (seq) seq, after AS a FROM rental_change WHERE op = 'I' AND after IS NOT NULL)
SELECT (SELECT max(rental_id) FROM rental_contract) + row_number() OVER (ORDER BY seq) AS rental_id,
       a.renter_id, a.vehicle_id, a.staff_id, a.start_date, a.end_date, a.total_cost,
       TIMESTAMP '2026-01-01 00:00:00' AS booked_at
FROM ins
"""


def effective_rental_updates(spark: SparkSession, root: str) -> DataFrame:
    """Update records that really change a field, with the changed field names."""
    ch = read_table(spark, root, "rental_change").where(F.col("op") == "U").dropDuplicates(["seq"])
    return (ch.select("seq", "rental_id", fields_differ("before", "after", IMAGE_FIELDS).alias("changed_fields"))
            .where(F.size("changed_fields") > 0))


EFFECTIVE_RENTAL_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM rental_change WHERE op = 'U'),
x AS (
  SELECT seq, rental_id, list_filter([
    CASE WHEN before.end_date IS DISTINCT FROM after.end_date THEN 'end_date' END,
    CASE WHEN before.renter_id IS DISTINCT FROM after.renter_id THEN 'renter_id' END,
    CASE WHEN before.staff_id IS DISTINCT FROM after.staff_id THEN 'staff_id' END,
    CASE WHEN before.start_date IS DISTINCT FROM after.start_date THEN 'start_date' END,
    CASE WHEN before.total_cost IS DISTINCT FROM after.total_cost THEN 'total_cost' END,
    CASE WHEN before.vehicle_id IS DISTINCT FROM after.vehicle_id THEN 'vehicle_id' END],
    lambda f: f IS NOT NULL) AS changed_fields
  FROM u
)
SELECT seq, rental_id, CAST(changed_fields AS VARCHAR[]) AS changed_fields FROM x WHERE len(changed_fields) > 0
"""


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes stamped earlier than some change applied before them.

    ``prior_max`` is a running maximum over the whole log in seq order,
    computed per seq range in parallel and stitched with a prefix over the
    ranges' maxima, so the log is never funnelled through one task.
    """
    ch = _changes(spark, root).select("seq", "rental_id", "changed_at")
    scanned = running_aggregate(ch, [], "seq", "changed_at", "prior_max", "max", inclusive=False)
    return (scanned.where(F.col("changed_at") < F.col("prior_max"))
            .select("seq", "rental_id", "changed_at", "prior_max",
                    F.expr("timestampdiff(SECOND, changed_at, prior_max)").cast("long").alias("lateness_seconds")))


LATE_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) seq, rental_id, changed_at FROM rental_change),
x AS (SELECT *, max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM ch)
SELECT seq, rental_id, changed_at, prior_max,
       CAST(floor(epoch_us(prior_max - changed_at) / 1000000) AS BIGINT) AS lateness_seconds
FROM x WHERE changed_at < prior_max
"""

# ---------------------------------------------------------------- availability


def apply_rental_changes(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY,
                         out_dir: str | None = None) -> DataFrame:
    """Vehicle availability after applying the change log in seq order, as the
    per-row trigger would leave it. Writes the next vehicle and rental tables
    and returns the stored vehicle statuses."""
    out = out_folder(spark, "apply_rental_changes", out_dir)
    stored = _stored_rentals(spark, root)
    changes = write_and_read(spark, _changes(spark, root), f"{out}/_changes")
    vehicle = read_table(spark, root, "fleet_vehicle")
    writes = write_and_read(spark, status_writes(stored, changes, as_of), f"{out}/status_events")
    status = final_status(vehicle.select("vehicle_id", "status"), writes)
    nxt_vehicle = vehicle.drop("status").join(status, "vehicle_id").select(*vehicle.columns)
    stored_vehicles = write_and_read(spark, nxt_vehicle, f"{out}/fleet_vehicle")
    write_table(apply_change_log(stored, changes), f"{out}/rental_contract")
    return stored_vehicles.select("vehicle_id", "status")


def close_rental_day(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY,
                     out_dir: str | None = None) -> DataFrame:
    """Bring rentals, payments and vehicle availability up to date with the
    change log, and report each vehicle's standing afterwards.

    Writes the next rental, payment and vehicle tables; a rerun writes the
    same three again beside the earlier ones. A payment follows its rental to
    another vehicle, and one whose rental is gone counts for none.
    """
    out = out_folder(spark, "close_rental_day", out_dir)
    stored, vehicle = _stored_rentals(spark, root), read_table(spark, root, "fleet_vehicle")
    changes = write_and_read(spark, _changes(spark, root), new_work_dir(spark, "changes"))
    last = last_change_per_rental(changes)
    rentals = write_and_read(spark, apply_last_changes(stored, last), free_path(spark, f"{out}/rental_contract"))
    payments = write_and_read(spark, _payments_left(spark, root, last), free_path(spark, f"{out}/rental_payment"))
    status = final_status(vehicle.select("vehicle_id", "status"), status_writes(stored, changes, as_of))
    vehicles = write_and_read(spark, vehicle.drop("status").join(status, "vehicle_id").select(*vehicle.columns),
                              free_path(spark, f"{out}/fleet_vehicle"))
    paid = payments.groupBy("rental_id").agg(F.sum("amount").alias("_paid"))
    standing = (rentals.join(paid, "rental_id", "left").groupBy("vehicle_id")
                .agg(F.count(F.lit(1)).alias("_rentals"),
                     F.count_if(active_on("start_date", "end_date", as_of)).alias("_active"),
                     F.sum("_paid").alias("_paid")))
    none = F.lit(0)
    return vehicles.join(standing, "vehicle_id", "left").select(
        "vehicle_id", "status", F.coalesce("_rentals", none).cast("long").alias("rentals"),
        F.coalesce("_active", none).cast("long").alias("active_rentals"),
        F.coalesce("_paid", none).cast(MONEY_SUM).alias("paid"))


def kept_renters(renter: DataFrame) -> DataFrame:
    """For each renter, ``kept_id``: the smallest id registered under the same licence number."""
    keyed = renter.select("renter_id", F.nullif(F.upper(F.trim("license_no")), F.lit("")).alias("_key"))
    stays = keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.min("renter_id").alias("_first"))
    return keyed.join(stays, "_key", "left").select("renter_id", F.coalesce("_first", "renter_id").alias("kept_id"))


def merge_renters(renter: DataFrame, rental: DataFrame, merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables after the renters in ``merged`` have given way to their ``kept_id``."""
    moved = rental.join(merged, "renter_id", "left").withColumn("renter_id", F.coalesce("kept_id", "renter_id"))
    return renter.join(merged, "renter_id", "left_anti").select(*renter.columns), moved.select(*rental.columns)


def merge_duplicate_renters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge renters registered more than once under one licence number,
    compared without case and surrounding blanks, and move their rentals to
    the record with the smallest id.

    Writes the next renter and rental tables and returns, per renter, the
    record that stays for it and how many rentals move there.
    """
    out = out_folder(spark, "merge_duplicate_renters", out_dir)
    renter, rental = read_table(spark, root, "renter"), _stored_rentals(spark, root)
    kept = write_and_read(spark, kept_renters(renter), new_work_dir(spark, "kept"))
    merged = kept.where(F.col("renter_id") != F.col("kept_id"))
    next_renter, next_rental = merge_renters(renter, rental, merged)
    write_table(next_renter, free_path(spark, f"{out}/renter"))
    write_table(next_rental, free_path(spark, f"{out}/rental_contract"))
    counts = rental.join(merged, "renter_id", "left_semi").groupBy("renter_id").agg(F.count(F.lit(1)).alias("_n"))
    return kept.join(counts, "renter_id", "left").select(
        "renter_id", "kept_id", F.coalesce("_n", F.lit(0)).cast("long").alias("rentals_moved"))


MERGE_DUPLICATE_RENTERS_SQL = """
WITH k AS (SELECT renter_id, nullif(upper(trim(license_no)), '') AS key FROM renter),
m AS (SELECT renter_id, CASE WHEN key IS NULL THEN renter_id ELSE min(renter_id) OVER (PARTITION BY key) END AS kept_id
      FROM k),
n AS (SELECT renter_id, count(DISTINCT rental_id) AS n FROM rental_contract GROUP BY 1)
SELECT renter_id, kept_id, CASE WHEN renter_id = kept_id THEN 0 ELSE coalesce(n.n, 0) END AS rentals_moved
FROM m LEFT JOIN n USING (renter_id)
"""


def status_events(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY) -> DataFrame:
    """Each status write the change log triggers, in application order."""
    writes = status_writes(_stored_rentals(spark, root), _changes(spark, root), as_of)
    return writes.orderBy("seq", "vehicle_id")


def flag_vehicles_in_service(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY,
                             job_ids=None, out_dir: str | None = None) -> DataFrame:
    """Mark vehicles ``Maintenance`` when one of the given jobs (default all)
    is dated ``as_of``; writes the next vehicle table."""
    out = out_folder(spark, "flag_vehicles_in_service", out_dir)
    jobs = read_table(spark, root, "service_job")
    wanted = _id_frame(spark, job_ids, "job_id")
    if wanted is not None:
        jobs = jobs.join(wanted, "job_id", "left_semi")
    vehicle = read_table(spark, root, "fleet_vehicle")
    status = flag_in_service(vehicle.select("vehicle_id", "status"), jobs, as_of)
    nxt = vehicle.drop("status").join(status, "vehicle_id").select(*vehicle.columns)
    return write_and_read(spark, nxt, f"{out}/fleet_vehicle").select("vehicle_id", "status")


FLAG_VEHICLES_IN_SERVICE_SQL = f"""
SELECT v.vehicle_id, CASE WHEN v.vehicle_id IN (SELECT vehicle_id FROM service_job WHERE job_date = DATE '{DEFAULT_DAY}')
                          THEN 'Maintenance' ELSE v.status END AS status
FROM fleet_vehicle v
"""


def reschedule_service_jobs(spark: SparkSession, root: str, job_ids=None, as_of: dt.date = DEFAULT_DAY,
                            out_dir: str | None = None) -> DataFrame:
    """Move the given jobs (default all) to ``as_of``, add 20.00 to their cost
    and mark their description; every new value comes from the old row.

    Writes the next job table with those rows replaced and returns them.
    """
    out = out_folder(spark, "reschedule_service_jobs", out_dir)
    jobs = read_table(spark, root, "service_job")
    wanted = _id_frame(spark, job_ids, "job_id")
    moved = jobs if wanted is None else jobs.join(wanted, "job_id", "left_semi")
    new_cost = (F.col("cost") + F.lit(20).cast("decimal(12,2)")).cast("decimal(13,2)")
    moved = moved.select("job_id", "vehicle_id", "staff_id", F.lit(as_of).alias("job_date"), new_cost.alias("cost"),
                         F.concat(F.col("description"), F.lit(" (updated)")).alias("description"))
    # What changes is stored once for the caller, and only those rows are kept apart.
    moved = write_and_read(spark, moved, free_path(spark, f"{out}/moved"))
    nxt = moved.withColumn("cost", F.col("cost").cast(MONEY))
    if wanted is not None:
        nxt = jobs.join(wanted, "job_id", "left_anti").select(*nxt.columns).unionByName(nxt)
    write_table(nxt, free_path(spark, f"{out}/service_job"))
    return moved


RESCHEDULE_SERVICE_JOBS_SQL = f"""
SELECT job_id, vehicle_id, staff_id, DATE '{DEFAULT_DAY}' AS job_date,
       CAST(cost + 20 AS DECIMAL(13,2)) AS cost, description || ' (updated)' AS description
FROM service_job
"""


def delete_vehicles(spark: SparkSession, root: str, vehicle_ids=None, out_dir: str | None = None) -> DataFrame:
    """Delete the requested vehicles unless rentals refer to them, removing
    their maintenance jobs with them.

    Blocks are decided for every request before anything is removed. By
    default every vehicle id found in the vehicle, rental or job tables is
    requested, so all three verdicts occur.
    """
    out = out_folder(spark, "delete_vehicles", out_dir)
    vehicle = read_table(spark, root, "fleet_vehicle")
    rental = read_table(spark, root, "rental_contract")
    jobs = read_table(spark, root, "service_job")
    wanted = _id_frame(spark, vehicle_ids, "vehicle_id")
    if wanted is None:
        wanted = (vehicle.select("vehicle_id").unionByName(rental.select("vehicle_id"))
                  .unionByName(jobs.select("vehicle_id")).where(F.col("vehicle_id").isNotNull()).distinct())
    known = vehicle.select("vehicle_id").distinct().withColumn("_known", F.lit(True))
    used = rental.select("vehicle_id").distinct().withColumn("_used", F.lit(True))
    job_counts = jobs.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_jobs"))
    verdict = (F.when(F.col("_known").isNull(), F.lit("missing"))
                .when(F.col("_used").isNotNull(), F.lit("blocked")).otherwise(F.lit("deleted")))
    verdicts = (wanted.join(known, "vehicle_id", "left").join(used, "vehicle_id", "left")
                .join(job_counts, "vehicle_id", "left")
                .select("vehicle_id", verdict.alias("verdict"),
                        F.when(verdict == "deleted", F.coalesce("_jobs", F.lit(0))).otherwise(F.lit(0))
                         .cast("long").alias("jobs_removed")))
    verdicts = write_and_read(spark, verdicts, f"{out}/verdicts")
    gone = verdicts.where(F.col("verdict") == "deleted").select("vehicle_id")
    write_table(vehicle.join(gone, "vehicle_id", "left_anti").select(*vehicle.columns), f"{out}/fleet_vehicle")
    write_table(jobs.join(gone, "vehicle_id", "left_anti").select(*jobs.columns), f"{out}/service_job")
    return verdicts


DELETE_VEHICLES_SQL = """
WITH req AS (
  SELECT vehicle_id FROM fleet_vehicle UNION SELECT vehicle_id FROM rental_contract
  UNION SELECT vehicle_id FROM service_job
),
v AS (
  SELECT r.vehicle_id,
         CASE WHEN r.vehicle_id NOT IN (SELECT vehicle_id FROM fleet_vehicle) THEN 'missing'
              WHEN r.vehicle_id IN (SELECT vehicle_id FROM rental_contract) THEN 'blocked'
              ELSE 'deleted' END AS verdict
  FROM req r WHERE r.vehicle_id IS NOT NULL
)
SELECT v.vehicle_id, v.verdict,
       CAST(CASE WHEN v.verdict = 'deleted' THEN (SELECT count(*) FROM service_job j WHERE j.vehicle_id = v.vehicle_id)
                 ELSE 0 END AS BIGINT) AS jobs_removed
FROM v
"""

# ---------------------------------------------------------------- competing writes


def merge_cost_increments(spark: SparkSession, root: str) -> DataFrame:
    """Add up every site's cost adjustment per rental so that none is lost."""
    ups = (_changes(spark, root).where((F.col("op") == "U") & F.col("before.total_cost").isNotNull()
                                       & F.col("after.total_cost").isNotNull())
           .select("rental_id", (F.col("after.total_cost") - F.col("before.total_cost")).alias("increment")))
    base = (read_table(spark, root, "rental_contract").select("rental_id", "total_cost")
            .groupBy("rental_id").agg(F.max("total_cost").alias("base_cost")))
    return merge_increments(base, ups)


MERGE_COST_INCREMENTS_SQL = """
WITH u AS (SELECT DISTINCT ON (seq) * FROM rental_change WHERE op = 'U'),
d AS (SELECT rental_id, after.total_cost - before.total_cost AS inc FROM u
      WHERE before.total_cost IS NOT NULL AND after.total_cost IS NOT NULL),
g AS (SELECT rental_id, count(*) AS n, sum(inc) AS inc FROM d GROUP BY 1),
b AS (SELECT rental_id, max(total_cost) AS base_cost FROM (SELECT DISTINCT rental_id, total_cost FROM rental_contract) GROUP BY 1)
SELECT g.rental_id, CAST(g.n AS BIGINT) AS updates, b.base_cost, CAST(g.inc AS DECIMAL(22,2)) AS increment,
       CAST(b.base_cost + g.inc AS DECIMAL(23,2)) AS merged_cost
FROM g LEFT JOIN b USING (rental_id)
"""


def conflicting_updates(spark: SparkSession, root: str) -> DataFrame:
    """Rentals changed from more than one site, and which site changed them first."""
    return conflicting(_changes(spark, root))


CONFLICTING_UPDATES_SQL = """
WITH ch AS (SELECT DISTINCT ON (seq) * FROM rental_change)
SELECT rental_id, CAST(count(DISTINCT site) AS BIGINT) AS sites, CAST(count(*) AS BIGINT) AS changes,
       min(seq) AS first_seq, arg_min(site, seq) AS first_site, list_sort(list_distinct(list(site))) AS sites_list
FROM ch GROUP BY rental_id HAVING count(DISTINCT site) >= 2
"""
