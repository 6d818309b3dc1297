"""Vehicle availability maintained from rental changes.

This is the per-row availability trigger re-expressed as set operations over
a whole ordered change batch:

1. each change's previous row state comes from the previous change of the
   same rental, or from the rental table before the batch;
2. each change becomes +1/-1 "active on as_of" deltas for the vehicles it
   touches, and the status writes it may cause;
3. a running sum of deltas per vehicle in seq order (split into seq ranges,
   so a very popular vehicle is still scanned in parallel) gives the vehicle's
   active count right after each change; a release is written only when that
   count is 0;
4. the last write per vehicle wins; vehicles without writes keep their status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.dates import active_on
from depotlens.operators.changes import applicable
from depotlens.operators.ordered import previous_value, running_aggregate

AVAILABLE, UNAVAILABLE, MAINTENANCE = "Available", "Unavailable", "Maintenance"


def _state(present, vehicle, start, end, as_of):
    return F.struct(present.alias("present"), vehicle.alias("vehicle_id"),
                    F.coalesce(active_on(start, end, as_of), F.lit(False)).alias("active"))


def status_writes(rentals: DataFrame, changes: DataFrame, as_of: dt.date,
                  n_buckets: int | None = None) -> DataFrame:
    """Every status write the changes trigger: (seq, vehicle_id, status).

    ``rentals`` is the rental table before the changes (distinct rows);
    ``changes`` holds one row per seq. Releases that find the vehicle busy
    write nothing.
    """
    ch = applicable(changes).select("seq", "op", "rental_id", "before", "after")
    is_del = F.col("op") == "D"
    new_state = _state(~is_del, F.col("after.vehicle_id"), F.col("after.start_date"),
                       F.col("after.end_date"), as_of)
    ch = previous_value(ch, ["rental_id"], "seq", new_state, "_prev_change", n_buckets)
    ch = ch.withColumn("_new", new_state)
    stored = rentals.select("rental_id", _state(F.lit(True), F.col("vehicle_id"), F.col("start_date"),
                                               F.col("end_date"), as_of).alias("_stored"))
    ch = ch.join(stored, "rental_id", "left")
    absent = F.struct(F.lit(False).alias("present"), F.lit(None).cast("long").alias("vehicle_id"),
                      F.lit(False).alias("active"))
    ch = ch.withColumn("_prev", F.coalesce("_prev_change", "_stored", absent)).drop("_prev_change", "_stored")

    ord_delta = F.col("seq") * 2
    ord_write = F.col("seq") * 2 + 1
    after_v, before_v = F.col("after.vehicle_id"), F.col("before.vehicle_id")
    moved = ~after_v.eqNullSafe(before_v)
    covers = F.coalesce(active_on(F.col("after.start_date"), F.col("after.end_date"), as_of), F.lit(False))
    op = F.col("op")

    def event(cond, vehicle, order, delta, status, if_idle):
        return F.when(cond, F.struct(vehicle.cast("long").alias("vehicle_id"), order.alias("ord"),
                                     F.lit(delta).alias("delta"), F.lit(status).cast("string").alias("status"),
                                     F.lit(if_idle).alias("if_idle")))

    # Every row a change can cause, built in one pass: the -1/+1 deltas of
    # the rental leaving and entering "active today", then the status writes
    # of the trigger rules; a release is kept only if the vehicle is idle.
    possible = F.array(
        event(F.col("_prev.present") & F.col("_prev.active"), F.col("_prev.vehicle_id"), ord_delta, -1, None, False),
        event(F.col("_new.present") & F.col("_new.active"), F.col("_new.vehicle_id"), ord_delta, 1, None, False),
        event(op == "I", after_v, ord_write, 0, UNAVAILABLE, False),
        event((op == "U") & moved, after_v, ord_write, 0, UNAVAILABLE, False),
        event((op == "U") & moved, before_v, ord_write, 0, AVAILABLE, True),
        event((op == "U") & ~moved & covers, after_v, ord_write, 0, UNAVAILABLE, False),
        event((op == "U") & ~moved & ~covers, after_v, ord_write, 0, AVAILABLE, True),
        event(op == "D", before_v, ord_write, 0, AVAILABLE, True),
    )
    events = (ch.select("seq", F.explode(F.array_compact(possible)).alias("e"))
                .select("seq", "e.*").where(F.col("vehicle_id").isNotNull()))

    base = (rentals.where(active_on("start_date", "end_date", as_of) & F.col("vehicle_id").isNotNull())
                   .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("_base")))
    counted = running_aggregate(events, ["vehicle_id"], "ord", "delta", "_run", "sum", True, n_buckets)
    counted = counted.join(base, "vehicle_id", "left").withColumn(
        "active_after", F.coalesce(F.col("_base"), F.lit(0)) + F.col("_run"))
    return (counted.where(F.col("status").isNotNull()
                          & (~F.col("if_idle") | (F.col("active_after") == 0)))
                   .select("seq", "vehicle_id", "status"))


def final_status(vehicle: DataFrame, writes: DataFrame) -> DataFrame:
    """Each vehicle's status after the writes: the last write wins, else the stored one."""
    last = writes.groupBy("vehicle_id").agg(F.max_by("status", "seq").alias("_written"))
    return (vehicle.join(last, "vehicle_id", "left")
                   .select("vehicle_id", F.coalesce("_written", "status").alias("status")))


def flag_in_service(vehicle: DataFrame, jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Mark vehicles ``Maintenance`` when one of ``jobs`` is dated ``as_of``."""
    flagged = jobs.where(F.col("job_date") == F.lit(as_of)).select("vehicle_id").distinct()
    return (vehicle.join(flagged.withColumn("_flag", F.lit(True)), "vehicle_id", "left")
                   .select("vehicle_id", F.when(F.col("_flag"), F.lit(MAINTENANCE))
                           .otherwise(F.col("status")).alias("status")))
