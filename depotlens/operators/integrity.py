"""Integrity rules checked over whole tables.

The source databases refuse a statement at its first bad row. Here every rule
is evaluated for every row in one projection, failures are gathered as rule
names, and accepted and rejected rows are split with a ``where``. Key and
reference rules are joins: uniqueness is a grouped count, a foreign key is a
``left_anti`` join against the parent's keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class TableRules:
    """Rules of one table. ``key`` is its first column."""

    table: str
    key: str
    not_null: list[str] = field(default_factory=list)
    non_negative: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    date_order: tuple[str, str] | None = None
    unique_also: list[str] = field(default_factory=list)
    foreign_keys: dict[str, str] = field(default_factory=dict)  # column -> parent table


# Rules of the six rental tables, from their declarations.
RENTAL_TABLE_RULES = {
    "renter": TableRules(
        "renter", "renter_id",
        not_null=["full_name", "license_no"],
        max_length={"full_name": 200, "license_no": 50, "contact": 50},
        unique_also=["license_no"]),
    "fleet_vehicle": TableRules(
        "fleet_vehicle", "vehicle_id",
        not_null=["model", "vehicle_type", "daily_rate", "status"],
        non_negative=["daily_rate"],
        max_length={"model": 100, "make": 100, "vehicle_type": 50, "status": 20}),
    "depot_staff": TableRules(
        "depot_staff", "staff_id",
        not_null=["full_name"],
        max_length={"full_name": 200, "role": 100, "phone": 50}),
    "rental_contract": TableRules(
        "rental_contract", "rental_id",
        not_null=["rental_id", "renter_id", "vehicle_id", "staff_id", "start_date",
                  "end_date", "total_cost"],
        non_negative=["total_cost"],
        date_order=("start_date", "end_date"),
        foreign_keys={"renter_id": "renter", "vehicle_id": "fleet_vehicle",
                      "staff_id": "depot_staff"}),
    "rental_payment": TableRules(
        "rental_payment", "payment_id",
        not_null=["payment_id", "rental_id", "amount", "paid_at", "method", "site"],
        non_negative=["amount"],
        max_length={"method": 50},
        unique_also=["rental_id"],
        foreign_keys={"rental_id": "rental_contract"}),
    "service_job": TableRules(
        "service_job", "job_id",
        not_null=["vehicle_id", "staff_id", "job_date", "cost"],
        non_negative=["cost"],
        foreign_keys={"vehicle_id": "fleet_vehicle", "staff_id": "depot_staff"}),
}

# Parents before children: a child is checked against its parents' accepted rows.
LOAD_ORDER = ["renter", "fleet_vehicle", "depot_staff", "rental_contract",
              "rental_payment", "service_job"]


def row_rule_checks(rules: TableRules) -> list[tuple[str, str, Column]]:
    """(rule, column, condition) for the rules decided by one row alone.

    A condition is TRUE when the row breaks the rule; NULL counts as passing,
    as in a CHECK constraint.
    """
    checks: list[tuple[str, str, Column]] = []
    for c in rules.not_null:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c in rules.non_negative:
        checks.append(("non_negative", c, F.col(c) < 0))
    if rules.date_order:
        start, end = rules.date_order
        checks.append(("date_order", end, F.col(end) < F.col(start)))
    for c, limit in rules.max_length.items():
        checks.append(("length", c, F.char_length(F.col(c)) > limit))
    return checks


def failed_rules(named_conditions: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names whose condition is TRUE; empty when none."""
    flags = [F.when(cond, F.lit(name)) for name, cond in named_conditions]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def shared_values(df: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` that more than one row has; NULL values never clash.

    Over distinct rows these are the values that differing rows share.
    """
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select(col))


def accepted_rentals(rental: DataFrame, renter: DataFrame, vehicle: DataFrame,
                     staff: DataFrame) -> DataFrame:
    """Distinct rentals with a non-negative cost, ordered dates and existing
    renter, vehicle and staff member.

    Stored rows that share a rental id are re-sent copies, so the row checks
    run before de-duplicating on the id alone: the filters reach the scan,
    and a caller that needs three columns reads and shuffles only those (a
    whole-row ``distinct()`` would read and shuffle every column). The parent
    checks are semi joins; the parents are dimension tables, which adaptive
    execution broadcasts when their measured size allows it.
    """
    cols = rental.columns
    ok = rental.where(
        F.col("total_cost").isNotNull() & (F.col("total_cost") >= 0)
        & (F.col("end_date") >= F.col("start_date")))
    return (ok.join(renter.select("renter_id"), "renter_id", "left_semi")
              .join(vehicle.select("vehicle_id"), "vehicle_id", "left_semi")
              .join(staff.select("staff_id"), "staff_id", "left_semi")
              .dropDuplicates(["rental_id"])
              .select(*cols))


def accepted_payments(payment: DataFrame, accepted: DataFrame) -> DataFrame:
    """Distinct payments with a non-negative amount for an accepted rental.

    Rows sharing a payment id are copies; de-duplicating on the id after the
    checks keeps the scan narrow, as for rentals.
    """
    return (payment.where(F.col("amount") >= 0)
                   .join(accepted.select("rental_id"), "rental_id", "left_semi")
                   .dropDuplicates(["payment_id"])
                   .select(*payment.columns))


def accepted_jobs(job: DataFrame, vehicle: DataFrame, staff: DataFrame) -> DataFrame:
    """Maintenance jobs with a non-negative cost on an existing vehicle and staff member."""
    return (job.where(F.col("cost").isNotNull() & (F.col("cost") >= 0))
               .join(vehicle.select("vehicle_id"), "vehicle_id", "left_semi")
               .join(staff.select("staff_id"), "staff_id", "left_semi")
               .select(*job.columns))


def table_violations(df: DataFrame, rules: TableRules,
                     parents: dict[str, DataFrame]) -> DataFrame:
    """All violations of one table as (table_name, rule, column_name, row_key).

    Identical rows count once. ``parents`` maps a parent table name to a
    DataFrame whose first column holds the parent keys.
    """
    def tags(checks: list[tuple[str, str, Column]]) -> Column:
        return F.array_compact(F.array(*[F.when(cond, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name")))
                                         for r, c, cond in checks]))

    unique = [rules.key, *rules.unique_also]
    # Rules on one row come first, so that only ids and rule names are shuffled.
    flagged = df.select(*dict.fromkeys([*unique, *rules.foreign_keys]), tags(row_rule_checks(rules)).alias("_found"))
    checks = []
    for col in unique:
        # Whole rows are compared only where a value repeats.
        repeated = df.join(shared_values(df, col), col, "left_semi").distinct()
        flagged = flagged.join(shared_values(repeated, col).withColumn(f"_u_{col}", F.lit(True)), col, "left")
        checks.append(("unique", col, F.col(f"_u_{col}").isNotNull()))
    for col, parent in rules.foreign_keys.items():
        pk = parents[parent]
        pk = pk.select(F.col(pk.columns[0]).alias(col)).distinct().withColumn(f"_fk_{col}", F.lit(True))
        flagged = flagged.join(pk, col, "left")
        checks.append(("foreign_key", col, F.col(col).isNotNull() & F.col(f"_fk_{col}").isNull()))
    result = (flagged.select(F.col(rules.key).cast("long").alias("row_key"),
                             F.explode(F.concat("_found", tags(checks))).alias("v"))
              .select(F.col("v.rule"), F.col("v.column_name"), "row_key"))
    return (result.select(F.lit(rules.table).alias("table_name"), "rule", "column_name", "row_key")
                  .distinct())
