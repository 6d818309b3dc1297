"""Declared schemas of the stored tables.

Every job reads with these schemas instead of inferring them, so a file with
a drifted type fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
RATE = T.DecimalType(10, 2)
DOSE = T.DecimalType(10, 2)
# Sums of money keep two decimals and gain ten digits of headroom.
MONEY_SUM = T.DecimalType(22, 2)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


RENTER = T.StructType([
    _f("renter_id", T.LongType(), False),
    _f("full_name", T.StringType(), False),
    _f("license_no", T.StringType(), False),
    _f("contact", T.StringType()),
    _f("address", T.StringType()),
    _f("region", T.StringType()),
])

FLEET_VEHICLE = T.StructType([
    _f("vehicle_id", T.LongType(), False),
    _f("model", T.StringType(), False),
    _f("make", T.StringType()),
    _f("vehicle_type", T.StringType(), False),
    _f("daily_rate", RATE),
    _f("status", T.StringType(), False),
])

DEPOT_STAFF = T.StructType([
    _f("staff_id", T.LongType(), False),
    _f("full_name", T.StringType(), False),
    _f("role", T.StringType()),
    _f("phone", T.StringType()),
    _f("supervisor_id", T.LongType()),
])

RENTAL_CONTRACT = T.StructType([
    _f("rental_id", T.LongType(), False),
    _f("renter_id", T.LongType(), False),
    _f("vehicle_id", T.LongType(), False),
    _f("staff_id", T.LongType(), False),
    _f("start_date", T.DateType(), False),
    _f("end_date", T.DateType(), False),
    _f("total_cost", MONEY),
    _f("booked_at", T.TimestampNTZType(), False),
])

RENTAL_PAYMENT = T.StructType([
    _f("payment_id", T.LongType(), False),
    _f("rental_id", T.LongType(), False),
    _f("amount", MONEY, False),
    _f("paid_at", T.TimestampNTZType(), False),
    _f("method", T.StringType(), False),
    _f("site", T.StringType(), False),
])

SERVICE_JOB = T.StructType([
    _f("job_id", T.LongType(), False),
    _f("vehicle_id", T.LongType(), False),
    _f("staff_id", T.LongType(), False),
    _f("job_date", T.DateType(), False),
    _f("cost", MONEY),
    _f("description", T.StringType()),
])

# The row image carried by a rental change: the rental columns a change may set.
RENTAL_IMAGE = T.StructType([
    _f("renter_id", T.LongType()),
    _f("vehicle_id", T.LongType()),
    _f("staff_id", T.LongType()),
    _f("start_date", T.DateType()),
    _f("end_date", T.DateType()),
    _f("total_cost", MONEY),
])
IMAGE_FIELDS = [f.name for f in RENTAL_IMAGE.fields]

RENTAL_CHANGE = T.StructType([
    _f("seq", T.LongType(), False),
    _f("op", T.StringType(), False),
    _f("rental_id", T.LongType(), False),
    _f("changed_at", T.TimestampNTZType(), False),
    _f("site", T.StringType(), False),
    _f("before", RENTAL_IMAGE),
    _f("after", RENTAL_IMAGE),
])

PRESCRIPTION = T.StructType([
    _f("prescription_id", T.LongType(), False),
    _f("patient_id", T.LongType(), False),
    _f("med_name", T.StringType(), False),
    _f("dose_mg", DOSE),
    _f("start_at", T.TimestampNTZType()),
    _f("end_at", T.TimestampNTZType()),
])

INVOICE = T.StructType([
    _f("invoice_id", T.LongType(), False),
    _f("total", MONEY),
])

INVOICE_LINE = T.StructType([
    _f("invoice_id", T.LongType()),
    _f("amount", MONEY),
    _f("updated_at", T.TimestampNTZType(), False),
])

INVOICE_AUDIT = T.StructType([
    _f("invoice_id", T.LongType()),
    _f("old_total", MONEY),
    _f("new_total", MONEY_SUM),
    _f("changed_at", T.TimestampNTZType()),
])

KNOWLEDGE_TRIPLE = T.StructType([
    _f("subject", T.StringType(), False),
    _f("predicate", T.StringType(), False),
    _f("object", T.StringType(), False),
])

POINT = T.StructType([_f("lon", T.DoubleType()), _f("lat", T.DoubleType())])

CLINIC = T.StructType([
    _f("clinic_id", T.LongType(), False),
    _f("name", T.StringType()),
    _f("location", POINT),
])

SCHEMAS: dict[str, T.StructType] = {
    "renter": RENTER,
    "fleet_vehicle": FLEET_VEHICLE,
    "depot_staff": DEPOT_STAFF,
    "rental_contract": RENTAL_CONTRACT,
    "rental_payment": RENTAL_PAYMENT,
    "service_job": SERVICE_JOB,
    "rental_change": RENTAL_CHANGE,
    "prescription": PRESCRIPTION,
    "invoice": INVOICE,
    "invoice_line": INVOICE_LINE,
    "knowledge_triple": KNOWLEDGE_TRIPLE,
    "clinic": CLINIC,
}

# First column of each table: its declared key and the row key in violation reports.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}
