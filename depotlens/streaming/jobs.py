"""Streaming jobs: invoice totals, vehicle availability, rental upserts,
validated rental ingest and daily payment totals.

State (totals, statuses, the set of applied changes) is kept as small per-batch
tables under ``<out>/state``; each batch reads what was written before it and
writes its own. Nothing is dropped for arriving late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.operators.changes import apply_change_log, apply_last_changes, last_change_per_rental
from depotlens.operators.intervals import merge_ranges
from depotlens.operators.status import final_status, status_writes
from depotlens.operators.totals import line_sums
from depotlens.plans.checks import rental_failures
from depotlens.plans.common import DEFAULT_DAY, free_path, out_folder
from depotlens.sources.schemas import MONEY_SUM, SCHEMAS
from depotlens.sources.tables import read_table, write_and_read
from depotlens.streaming.state import ChangeState


def stream_source(spark: SparkSession, root: str, table: str, source_dir: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """A file stream of ``table`` with its declared schema.

    By default the stream watches ``root`` for files named ``<table>.parquet``;
    ``source_dir`` instead watches a folder where new part files of the
    table land.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source_dir:
        return reader.parquet(source_dir)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def _latest(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest per-batch snapshot under ``path`` (optionally older than ``before``).

    Folder names tell which it is, so files of earlier batches stay unopened.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    epochs = [int(n.removeprefix("epoch=")) for n in names if n.startswith("epoch=")]
    epochs = [e for e in epochs if before is None or e < before]
    return spark.read.parquet(f"{path}/epoch={max(epochs)}") if epochs else None


def _all_before(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col("epoch") < before).drop("epoch")


def _put(df: DataFrame, path: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------- invoice totals


def stream_bill_totals(spark: SparkSession, root: str, out_dir: str | None = None,
                       source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep invoice totals and their audit log current while lines arrive.

    Each micro-batch acts as one statement: it stores the sums of its own lines,
    and one audit row (old and new total, stamped with the batch's latest line
    time) per touched invoice. What a batch writes depends on its lines, not on
    the number of invoices. Lines of unknown or NULL invoices count nowhere.
    Returns every invoice with its current total.
    """
    out = out_folder(spark, "stream_bill_totals", out_dir)
    invoice = read_table(spark, root, "invoice")
    totals = ChangeState(f"{out}/state/totals", lambda rows: rows.groupBy("invoice_id").agg(
        F.sum("total").cast(MONEY_SUM).alias("total")))
    none = F.lit(0).cast(MONEY_SUM)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        sums = line_sums(batch).join(invoice.select("invoice_id"), "invoice_id", "left_semi")
        new = totals.add(sums.select("invoice_id", F.coalesce("line_sum", none).cast(MONEY_SUM).alias("total")), epoch)
        stamp = batch.agg(F.max("updated_at")).scalar()
        before = totals.read(s, epoch)
        if before is None:
            before = new.limit(0)
        old = F.coalesce(F.col("old.total"), none)
        audit = new.alias("new").join(before.alias("old"), "invoice_id", "left").select(
            "invoice_id", old.alias("old_total"), (old + F.col("new.total")).cast(MONEY_SUM).alias("new_total"),
            stamp.alias("changed_at"))
        _put(audit, f"{out}/invoice_audit", epoch)

    lines = stream_source(spark, root, "invoice_line", source_dir, max_files)
    _run(lines.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    current = totals.read(spark)
    if current is None:
        current = spark.createDataFrame([], f"invoice_id long, total {MONEY_SUM.simpleString()}")
    return (invoice.select("invoice_id").join(current, "invoice_id", "left")
            .select("invoice_id", F.coalesce("total", none).cast(MONEY_SUM).alias("total")))


STREAM_BILL_TOTALS_SQL = """
SELECT i.invoice_id, CAST(coalesce(s.amt, 0) AS DECIMAL(22,2)) AS total
FROM invoice i LEFT JOIN (SELECT invoice_id, sum(amount) AS amt FROM invoice_line
                          WHERE invoice_id IS NOT NULL GROUP BY 1) s USING (invoice_id)
"""

# ---------------------------------------------------------------- availability


def stream_vehicle_status(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY,
                          out_dir: str | None = None, source_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Keep vehicle availability current while rental changes arrive.

    A seq delivered again is applied once. When a batch holds only seqs
    after everything applied so far, it is applied on top of the previous
    statuses; when a late change with an earlier seq arrives, statuses are
    recomputed from the whole log so far, so the result never depends on
    arrival order. Returns the latest statuses.
    """
    out = out_folder(spark, "stream_vehicle_status", out_dir)
    stored = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    vehicle = read_table(spark, root, "fleet_vehicle").select("vehicle_id", "status")
    log_path, status_path = f"{out}/state/log", f"{out}/state/vehicle_status"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        prev_log = _all_before(s, log_path, epoch)
        new = batch.dropDuplicates(["seq"])
        if prev_log is not None:
            new = new.join(prev_log.select("seq"), "seq", "left_anti")
        _put(new, log_path, epoch)
        new = s.read.parquet(f"{log_path}/epoch={epoch}")
        prev_status = _latest(s, status_path, before=epoch)
        prev_max = prev_log.agg(F.max("seq")).first()[0] if prev_log is not None else None
        new_min = new.agg(F.min("seq")).first()[0]
        if new_min is None:
            statuses = prev_status if prev_status is not None else vehicle
        elif prev_max is None or new_min > prev_max:
            rentals_now = stored if prev_log is None else apply_change_log(stored, prev_log)
            start = prev_status if prev_status is not None else vehicle
            statuses = final_status(start, status_writes(rentals_now, new, as_of))
        else:
            everything = prev_log.unionByName(new)
            statuses = final_status(vehicle, status_writes(stored, everything, as_of))
        _put(statuses.select("vehicle_id", "status"), status_path, epoch)

    changes = stream_source(spark, root, "rental_change", source_dir, max_files)
    _run(changes.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    latest = _latest(spark, status_path)
    return latest if latest is not None else vehicle


def stream_vehicle_returns(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_DAY, out_dir: str | None = None,
                           source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The days on which vehicles are taken and become free again, kept current while rental changes arrive.

    Each batch works out the taken stretches of the vehicles it touches anew and
    stores only those; the first one takes in all stored rentals. A stretch
    carries its last day, so a vehicle is free on the day after without any
    further change: a later run with another ``as_of`` reports it even if nothing
    has arrived. Returns the switches up to and including ``as_of``.
    """
    out = out_folder(spark, "stream_vehicle_returns", out_dir)
    stored = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    latest = F.max_by(F.struct("last_seq", "last_op", "last_after"), "last_seq").alias("_l")
    changes = ChangeState(f"{out}/state/last_change", lambda rows: rows.groupBy("rental_id").agg(latest).select("rental_id", "_l.*"))
    newest = F.max_by(F.struct("batch", "stretches"), "batch").alias("_n")
    taken = ChangeState(f"{out}/state/taken", lambda rows: rows.groupBy("vehicle_id").agg(newest).select("vehicle_id", "_n.*"))

    def stretches(rentals: DataFrame) -> DataFrame:
        merged = merge_ranges(rentals, "vehicle_id", "start_date", "end_date")
        # No longer than the vehicle's calendar.
        return merged.groupBy(F.col("key").alias("vehicle_id")).agg(F.collect_list(F.struct("start", "end")).alias("stretches"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        before = changes.read(s, epoch)
        new = changes.add(last_change_per_rental(batch.dropDuplicates(["seq"])).select(
            "rental_id", "last_seq", "last_op", "last_after"), epoch)
        rentals = apply_last_changes(stored, changes.read(s, epoch + 1))
        if before is None:
            # Vehicles that lose their only rental have nothing to correct yet.
            taken.add(stretches(rentals).select("vehicle_id", F.lit(epoch).alias("batch"), "stretches"), epoch)
            return
        # The vehicles that the batch's rentals were on before and are on now.
        known = apply_last_changes(stored, before).join(new.select("rental_id"), "rental_id", "left_semi")
        touched = known.select("vehicle_id").union(new.select("last_after.vehicle_id")).where("vehicle_id is not null").distinct()
        found = stretches(rentals.join(touched, "vehicle_id", "left_semi"))
        taken.add(touched.join(found, "vehicle_id", "left").select("vehicle_id", F.lit(epoch).alias("batch"), "stretches"), epoch)

    source = stream_source(spark, root, "rental_change", source_dir, max_files)
    _run(source.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    current = taken.read(spark)
    if current is None:
        current = stretches(stored)
    day, free = F.col("s.start"), F.date_add("s.end", 1)
    switches = F.array(F.struct(day.alias("changed_on"), F.lit("Unavailable").alias("status")),
                       F.struct(free.alias("changed_on"), F.lit("Available").alias("status")))
    return (current.select("vehicle_id", F.explode("stretches").alias("s")).select("vehicle_id", F.explode(switches).alias("x"))
            .select("vehicle_id", "x.*").where(F.col("changed_on") <= F.lit(as_of)))


# ---------------------------------------------------------------- rental upserts


def stream_rental_upserts(spark: SparkSession, root: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the rental table current by upserting and deleting rows as changes
    arrive.

    Each batch stores the last change, by seq, of the rentals it touches. Of
    several changes of a rental the latest by seq counts, whatever the order of
    arrival, so re-sent and late changes give the same table. The table is the
    stored one with these changes merged in, which costs a read, not a write of
    all rentals for each batch. Returns it as stored at the end of the run.
    """
    out = out_folder(spark, "stream_rental_upserts", out_dir)
    stored = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    latest = F.max_by(F.struct("last_seq", "last_op", "last_after"), "last_seq").alias("_l")
    changes = ChangeState(f"{out}/state/last_change", lambda rows: rows.groupBy("rental_id").agg(latest).select("rental_id", "_l.*"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        last = last_change_per_rental(batch.dropDuplicates(["seq"]))
        changes.add(last.select("rental_id", "last_seq", "last_op", "last_after"), epoch)

    source = stream_source(spark, root, "rental_change", source_dir, max_files)
    _run(source.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    last = changes.read(spark)
    if last is None:
        return stored
    return write_and_read(spark, apply_last_changes(stored, last), free_path(spark, f"{out}/rental_contract"))


# ---------------------------------------------------------------- validated ingest


def stream_rental_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                         source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Validate rentals as they arrive and append accepted ones to the clean table.

    Copies of rows already seen are dropped by a stored table of ids and row
    hashes, not by state in memory. Each batch is checked with the clean-rental rules against the
    static renter, vehicle and staff tables; a rental id seen with two
    different rows (in this batch or an earlier one) fails ``unique``.
    Accepted rows go to ``clean/``, rejected ones with their failed rules to
    ``quarantine/``. Returns the clean rentals, without any id that later
    turned out to clash.
    """
    out = out_folder(spark, "stream_rental_ingest", out_dir)
    renter = read_table(spark, root, "renter")
    vehicle = read_table(spark, root, "fleet_vehicle")
    staff = read_table(spark, root, "depot_staff")
    seen_path, clean_path, quarantine_path = f"{out}/state/seen", f"{out}/clean", f"{out}/quarantine"
    cols = [f.name for f in SCHEMAS["rental_contract"].fields]
    row_hash = F.xxhash64(*cols)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        rows = batch.select(*cols, row_hash.alias("_h")).distinct()
        earlier = _all_before(s, seen_path, epoch)
        if earlier is not None:
            rows = rows.join(earlier, ["rental_id", "_h"], "left_anti")
        _put(rows.select("rental_id", "_h"), seen_path, epoch)
        rows = rows.select(*cols)
        seen = s.read.parquet(seen_path).where(F.col("epoch") <= epoch)
        clashes = (seen.join(rows.select("rental_id").distinct(), "rental_id", "left_semi")
                   .groupBy("rental_id").agg(F.count_distinct("_h").alias("_n"))
                   .where(F.col("_n") > 1).select("rental_id"))
        checked = rental_failures(rows, renter, vehicle, staff)
        checked = (checked.join(clashes.withColumn("_clash", F.lit(True)), "rental_id", "left")
                   .withColumn("failed_rules", F.when(F.col("_clash"), F.array_sort(F.array_distinct(
                       F.array_union("failed_rules", F.array(F.lit("unique")))))).otherwise(F.col("failed_rules")))
                   .drop("_clash"))
        _put(checked.where(F.size("failed_rules") == 0).select(*cols), clean_path, epoch)
        _put(checked.where(F.size("failed_rules") > 0), quarantine_path, epoch)

    rentals = stream_source(spark, root, "rental_contract", source_dir, max_files)
    _run(rentals.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    try:
        clean = spark.read.parquet(clean_path).drop("epoch")
        seen = spark.read.parquet(seen_path)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMAS["rental_contract"])
    clashing = seen.groupBy("rental_id").agg(F.count_distinct("_h").alias("_n")).where(F.col("_n") > 1)
    return clean.join(clashing, "rental_id", "left_anti").select(*cols)


# ---------------------------------------------------------------- daily payments

def stream_daily_payments(spark: SparkSession, root: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Payment count and sum per site and payment day, kept current as payments
    arrive, however late.

    Each batch keeps only payments that no earlier batch had, looking them up
    in the stored months it touches, and stores its own sums. Summed up, these
    equal the same aggregate over the whole table, whatever the batches.
    """
    out = out_folder(spark, "stream_daily_payments", out_dir)
    sums_path, seen_path = f"{out}/state/daily", f"{out}/state/seen"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        rows = (batch.dropDuplicates(["payment_id"])
                .select("payment_id", "site", "amount", F.to_date("paid_at").alias("pay_date"),
                        F.date_format("paid_at", "yyyyMM").cast("int").alias("month")))
        months = [r[0] for r in rows.select("month").distinct().collect()]  # one value for each calendar month
        try:
            seen = s.read.parquet(seen_path).where((F.col("epoch") < epoch) & F.col("month").isin(months))
            rows = rows.join(seen.select("payment_id"), "payment_id", "left_anti")
        except AnalysisException:
            pass  # the first batch
        rows.select("payment_id", "month").repartition("month").write.mode("overwrite").partitionBy("month").parquet(
            f"{seen_path}/epoch={epoch}")
        _put(rows.groupBy("site", "pay_date").agg(F.count(F.lit(1)).alias("payment_count"),
                                                  F.sum("amount").cast(MONEY_SUM).alias("total_amount")), sums_path, epoch)

    pay = stream_source(spark, root, "rental_payment", source_dir, max_files)
    _run(pay.writeStream.foreachBatch(per_batch), f"{out}/_checkpoint")
    try:
        sums = spark.read.parquet(sums_path)
    except AnalysisException:
        return spark.createDataFrame([], "site string, pay_date date, payment_count long, total_amount decimal(22,2)")
    return sums.groupBy("site", "pay_date").agg(F.sum("payment_count").alias("payment_count"),
                                                F.sum("total_amount").cast(MONEY_SUM).alias("total_amount"))


STREAM_DAILY_PAYMENTS_SQL = """
SELECT site, CAST(paid_at AS DATE) AS pay_date, CAST(count(*) AS BIGINT) AS payment_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM rental_payment) GROUP BY 1, 2
"""


def _reference_sql():
    from depotlens.plans.changes import RENTAL_TABLE_AFTER_CHANGES_SQL
    from depotlens.plans.checks import CLEAN_RENTALS_SQL

    return RENTAL_TABLE_AFTER_CHANGES_SQL, CLEAN_RENTALS_SQL


# The upserted rental table equals the change log applied in one batch, and
# the streamed clean table equals the batch clean-rental result.
STREAM_RENTAL_UPSERTS_SQL, STREAM_RENTAL_INGEST_SQL = _reference_sql()

STREAM_VEHICLE_RETURNS_SQL = f"""
WITH rentals AS ({STREAM_RENTAL_UPSERTS_SQL}),
t AS (SELECT vehicle_id, start_date AS s, end_date AS e FROM rentals WHERE vehicle_id IS NOT NULL AND end_date >= start_date),
f AS (SELECT *, coalesce(s > max(e) OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1,
                         true) AS fresh FROM t),
g AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY vehicle_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS stretch FROM f),
p AS (SELECT vehicle_id, min(s) AS s, max(e) AS e FROM g GROUP BY vehicle_id, stretch),
x AS (SELECT vehicle_id, s AS changed_on, 'Unavailable' AS status FROM p UNION ALL SELECT vehicle_id, e + 1, 'Available' FROM p)
SELECT * FROM x WHERE changed_on <= DATE '{DEFAULT_DAY}'
"""
