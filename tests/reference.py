"""Helpers for checking a plan against its reference SQL.

The reference SQL runs in DuckDB over views named after the stored tables.
Rows are compared as multisets after normalising types, so the check does not
depend on row order; floating-point values are compared to 9 significant
digits.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = ["renter", "fleet_vehicle", "depot_staff", "rental_contract", "rental_payment",
          "service_job", "rental_change", "prescription", "invoice", "invoice_line",
          "knowledge_triple", "clinic"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise_rows(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the reference SQL's rows."""
    names, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    a, b = normalise_rows(got), normalise_rows(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, (f"rows differ: spark {len(got)} vs sql {len(expected)}; "
                   f"spark only {only_a}; sql only {only_b}")
