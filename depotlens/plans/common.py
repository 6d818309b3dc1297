"""Defaults and table bundles shared by the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from depotlens.operators.integrity import accepted_jobs, accepted_payments, accepted_rentals
from depotlens.session import new_work_dir
from depotlens.sources.tables import read_table

# Default "today" for rental and maintenance questions: inside the period the
# rental change log covers, so status and activity questions have answers.
DEFAULT_DAY = dt.date(2025, 9, 15)
# Default moment for prescription questions.
DEFAULT_MOMENT = dt.datetime(2025, 9, 15, 12, 0, 0)
# Default time stamped on audit rows and defaulted columns.
DEFAULT_AUDIT_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def out_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, job)


def free_path(spark: SparkSession, path: str) -> str:
    """``path``, or the first of ``path_2``, ``path_3`` ... that doesn't exist, so that a rerun keeps earlier results."""
    jvm = spark.sparkContext._jvm
    conf, number, at = spark.sparkContext._jsc.hadoopConfiguration(), 1, path
    while (p := jvm.org.apache.hadoop.fs.Path(at)).getFileSystem(conf).exists(p):
        number += 1
        at = f"{path}_{number}"
    return at


def accepted_rentals_at(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """Accepted rentals, of those for which ``where`` holds.

    Copies of a rental are equal, so the condition can go below their removal and reach the scan.
    """
    rental = read_table(spark, root, "rental_contract")
    return accepted_rentals(rental if where is None else rental.where(where),
                            read_table(spark, root, "renter"),
                            read_table(spark, root, "fleet_vehicle"),
                            read_table(spark, root, "depot_staff"))


def accepted_payments_at(spark: SparkSession, root: str, accepted: DataFrame) -> DataFrame:
    return accepted_payments(read_table(spark, root, "rental_payment"), accepted)


def accepted_jobs_at(spark: SparkSession, root: str) -> DataFrame:
    return accepted_jobs(read_table(spark, root, "service_job"),
                         read_table(spark, root, "fleet_vehicle"),
                         read_table(spark, root, "depot_staff"))
