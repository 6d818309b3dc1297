"""Regional fragments, cross-site joins, staging loads and consistency
between the rental site and the payment sites."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotlens.functions.text import fold_key
from depotlens.operators.ordered import number_rows
from depotlens.operators.sites import paired_verdicts, payment_sums, reconcile
from depotlens.plans.changes import (
    LAST_CHANGE_SQL,
    kept_renters,
    merge_renters,
    payments_after_changes,
    rental_table_after_changes,
)
from depotlens.plans.common import DEFAULT_AUDIT_TIME, accepted_rentals_at, free_path, out_folder
from depotlens.plans.sql_common import ACCEPTED_RENTALS_SQL
from depotlens.session import new_work_dir
from depotlens.sources.parts import PartTable
from depotlens.sources.schemas import KEYS, MONEY, MONEY_SUM
from depotlens.sources.sites import fragment_table, label_fragments, remote_append, remote_scan, truncate_reload
from depotlens.sources.tables import read_table, write_and_read, write_table


def fragment_renters(spark: SparkSession, root: str, regions: list[str] | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Split renters into one stored fragment per region (compared trimmed and
    case-folded); renters of no listed region are returned with a NULL
    fragment rather than dropped."""
    regions = regions or ["North", "South"]
    out = out_folder(spark, "fragment_renters", out_dir)
    renter = read_table(spark, root, "renter")
    labelled = fragment_table(renter, [(r, fold_key("region") == F.lit(r.strip().upper())) for r in regions],
                              f"{out}/renter_fragments")
    return spark.read.schema(labelled.schema).parquet(f"{out}/renter_fragments").select(
        "renter_id", "full_name", "region", "fragment")


FRAGMENT_RENTERS_SQL = """
SELECT renter_id, full_name, region,
       CASE WHEN upper(trim(region)) = 'NORTH' THEN 'North' WHEN upper(trim(region)) = 'SOUTH' THEN 'South' END AS fragment
FROM renter
"""


def renter_fragment_sizes(spark: SparkSession, root: str, regions: list[str] | None = None) -> DataFrame:
    """Renters, renters with at least one accepted rental, and accepted
    rentals per regional fragment, to size each fragment before placing it at
    a site. Regions are compared trimmed and case-folded, as when the
    fragments are stored; renters of no listed region form the NULL fragment.

    Rentals are counted per renter first, so the join meets one row per
    renter and a renter holding a third of all rentals is one partial count
    per task.
    """
    regions = regions or ["North", "South"]
    renter = label_fragments(read_table(spark, root, "renter").select("renter_id", "region"),
                             [(r, fold_key("region") == F.lit(r.strip().upper())) for r in regions])
    per_renter = accepted_rentals_at(spark, root).groupBy("renter_id").agg(F.count(F.lit(1)).alias("_n"))
    return (renter.join(per_renter, "renter_id", "left").groupBy("fragment")
            .agg(F.count(F.lit(1)).alias("renters"), F.count("_n").alias("active_renters"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rentals"))
            .orderBy(F.col("fragment").asc_nulls_last()))


RENTER_FRAGMENT_SIZES_SQL = f"""
WITH {ACCEPTED_RENTALS_SQL},
n AS (SELECT renter_id, count(*) AS n FROM accepted GROUP BY 1),
f AS (
  SELECT renter_id,
         CASE WHEN upper(trim(region)) = 'NORTH' THEN 'North' WHEN upper(trim(region)) = 'SOUTH' THEN 'South' END
           AS fragment
  FROM renter
)
SELECT f.fragment, CAST(count(*) AS BIGINT) AS renters, CAST(count(n.n) AS BIGINT) AS active_renters,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS rentals
FROM f LEFT JOIN n USING (renter_id)
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def cross_site_rentals(spark: SparkSession, root: str, region: str = "North",
                       rental_site: dict | None = None) -> DataFrame:
    """Renters of one regional fragment joined with the rentals held at another
    site, described as for ``remote_scan``; by default both lie under ``root``."""
    renter = read_table(spark, root, "renter").where(fold_key("region") == F.lit(region.strip().upper()))
    rental = remote_scan(spark, rental_site or {"root": root}, "rental_contract").dropDuplicates(["rental_id"])
    return (rental.select("rental_id", "renter_id").join(renter.select("renter_id", "full_name"), "renter_id")
            .select("renter_id", "full_name", "rental_id"))


CROSS_SITE_RENTALS_SQL = """
SELECT n.renter_id, n.full_name, r.rental_id
FROM (SELECT DISTINCT * FROM rental_contract) r JOIN renter n ON n.renter_id = r.renter_id
WHERE upper(trim(n.region)) = 'NORTH'
"""

STAGING_COLUMNS = ["payment_id", "rental_id", "amount", "paid_at"]
STAGING_TYPES = [T.LongType(), T.LongType(), MONEY, T.TimestampNTZType()]


def reload_payment_staging(spark: SparkSession, root: str, parallelism: int = 1,
                           out_dir: str | None = None) -> DataFrame:
    """Truncate the payment staging table and bulk-load it again from the
    payment source by column position; copies are kept, nothing is validated."""
    out = out_folder(spark, "reload_payment_staging", out_dir)
    target = f"{out}/payments_staging"
    truncate_reload(read_table(spark, root, "rental_payment"), target, STAGING_COLUMNS, STAGING_TYPES, parallelism)
    return spark.read.parquet(target)


RELOAD_PAYMENT_STAGING_SQL = "SELECT payment_id, rental_id, amount, paid_at FROM rental_payment"


def paired_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accept each rental together with all its payments, or neither, naming
    the reason for refusals; writes the accepted rentals and payments."""
    out = out_folder(spark, "paired_load", out_dir)
    rental = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    pay = read_table(spark, root, "rental_payment").dropDuplicates(["payment_id"])
    flagged = (rental
               .join(read_table(spark, root, "renter").select("renter_id").withColumn("_r", F.lit(True)), "renter_id", "left")
               .join(read_table(spark, root, "fleet_vehicle").select("vehicle_id").withColumn("_v", F.lit(True)),
                     "vehicle_id", "left")
               .join(read_table(spark, root, "depot_staff").select("staff_id").withColumn("_s", F.lit(True)),
                     "staff_id", "left"))
    required = [c for c in rental.columns if c != "booked_at"]
    ok = (~F.greatest(*[F.col(c).isNull() for c in required]) & (F.col("total_cost") >= 0)
          & (F.col("end_date") >= F.col("start_date"))
          & F.col("_r").isNotNull() & F.col("_v").isNotNull() & F.col("_s").isNotNull())
    verdicts = write_and_read(spark, paired_verdicts(flagged, pay, ok, F.col("amount") >= 0), f"{out}/verdicts")
    accepted = verdicts.where("accepted").select("rental_id")
    write_table(rental.join(accepted, "rental_id", "left_semi").select(*rental.columns), f"{out}/rental_contract")
    write_table(pay.join(accepted, "rental_id", "left_semi").select(*pay.columns), f"{out}/rental_payment")
    return verdicts


PAIRED_LOAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract), p AS (SELECT DISTINCT * FROM rental_payment),
rv AS (SELECT rental_id, bool_and(coalesce(
         rental_id IS NOT NULL AND renter_id IS NOT NULL AND vehicle_id IS NOT NULL AND staff_id IS NOT NULL
         AND start_date IS NOT NULL AND end_date IS NOT NULL AND total_cost IS NOT NULL
         AND total_cost >= 0 AND end_date >= start_date
         AND renter_id IN (SELECT renter_id FROM renter) AND vehicle_id IN (SELECT vehicle_id FROM fleet_vehicle)
         AND staff_id IN (SELECT staff_id FROM depot_staff), false)) AS ok FROM r GROUP BY 1),
pv AS (SELECT rental_id, count(*) AS n, bool_and(coalesce(amount >= 0, false)) AS ok FROM p GROUP BY 1),
x AS (
  SELECT coalesce(rv.rental_id, pv.rental_id) AS rental_id,
         CASE WHEN rv.rental_id IS NULL THEN 'no_rental' WHEN NOT rv.ok THEN 'rental_invalid'
              WHEN pv.rental_id IS NULL THEN 'no_payment' WHEN NOT pv.ok THEN 'payment_invalid' END AS reason,
         coalesce(pv.n, 0) AS n
  FROM rv FULL OUTER JOIN pv ON rv.rental_id = pv.rental_id
)
SELECT rental_id, reason IS NULL AS accepted, reason, CAST(n AS BIGINT) AS payments FROM x
"""


def reconcile_sites(spark: SparkSession, root: str) -> DataFrame:
    """Classify each rental as matched, local only, remote only or amount differing."""
    rental = read_table(spark, root, "rental_contract").dropDuplicates(["rental_id"])
    pay = read_table(spark, root, "rental_payment").dropDuplicates(["payment_id"])
    return reconcile(rental, pay)


RECONCILE_SITES_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental_contract), p AS (SELECT DISTINCT * FROM rental_payment),
ps AS (SELECT rental_id, sum(amount) AS paid FROM p GROUP BY 1)
SELECT coalesce(r.rental_id, ps.rental_id) AS rental_id,
       CASE WHEN r.rental_id IS NULL THEN 'remote_only' WHEN ps.rental_id IS NULL THEN 'local_only'
            WHEN r.total_cost IS NULL OR ps.paid <> r.total_cost THEN 'amount_differs' ELSE 'matched' END AS state,
       r.total_cost AS cost, CAST(ps.paid AS DECIMAL(22,2)) AS paid
FROM r FULL OUTER JOIN ps ON r.rental_id = ps.rental_id
"""


def resolve_pending(rentals: DataFrame, payments: DataFrame, decisions: DataFrame,
                    as_of: dt.datetime = DEFAULT_AUDIT_TIME, site: str = "site_hq") -> dict[str, DataFrame]:
    """Complete or roll back half-applied rental/payment writes.

    ``decisions`` holds (rental_id, decision) with decision ``commit`` or
    ``rollback`` for pending rentals (a rental without payment, or payments
    without rental). Rollback removes the half that was applied. Commit of a
    rental without payment adds its payment for the rental's cost under a
    new payment id; payments without a rental cannot be completed here and
    are kept, reported as ``needs_rental``.

    Returns ``{"actions", "rental_contract", "rental_payment"}``.
    """
    state = reconcile(rentals, payments).where(F.col("state").isin("local_only", "remote_only"))
    d = state.join(decisions.select("rental_id", F.lower(F.trim("decision")).alias("decision")), "rental_id")
    action = (F.when((F.col("state") == "local_only") & (F.col("decision") == "rollback"), F.lit("rental_removed"))
               .when((F.col("state") == "local_only") & (F.col("decision") == "commit") & F.col("cost").isNotNull(),
                     F.lit("payment_added"))
               .when((F.col("state") == "remote_only") & (F.col("decision") == "rollback"), F.lit("payments_removed"))
               .when(F.col("state") == "remote_only", F.lit("needs_rental"))
               .otherwise(F.lit("kept")))
    actions = d.select("rental_id", "state", "decision", action.alias("action"), "cost")
    removed_rentals = actions.where(F.col("action") == "rental_removed").select("rental_id")
    removed_payments = actions.where(F.col("action") == "payments_removed").select("rental_id")
    added = actions.where(F.col("action") == "payment_added")
    last_payment = payments.agg(F.max("payment_id")).scalar()
    new_payments = number_rows(added.select("rental_id", "cost"), "rental_id", "payment_id",
                               F.coalesce(last_payment, F.lit(0)) + 1)
    new_payments = new_payments.select(
        "payment_id", "rental_id", F.col("cost").alias("amount"), F.lit(as_of).cast("timestamp_ntz").alias("paid_at"),
        F.lit("Pending").alias("method"), F.lit(site).alias("site"))
    return {
        "actions": actions.drop("cost"),
        "rental_contract": rentals.join(removed_rentals, "rental_id", "left_anti").select(*rentals.columns),
        "rental_payment": (payments.join(removed_payments, "rental_id", "left_anti").select(*payments.columns)
                           .unionByName(new_payments.select(*payments.columns))),
    }


def apply_decisions(spark: SparkSession, rentals: DataFrame, payments: DataFrame, decisions: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Resolve pending writes as ``resolve_pending`` does, store the resolved
    rental and payment tables, and return the actions as stored."""
    out, stored = out_folder(spark, "resolve_pending", out_dir), {}
    for name, table in resolve_pending(rentals, payments, decisions).items():
        stored[name] = write_and_read(spark, table, free_path(spark, f"{out}/{name}"))
    return stored["actions"]


def distribute_to_sites(spark: SparkSession, root: str, regions: list[str] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Place renters, their rentals and those rentals' payments at one site per
    region, so that each branch holds all it needs about its own customers.

    Sites lie at ``<out>/sites/<region>``, each a root of whole tables; rows
    that belong to no region are kept at ``<out>/remainder``. Rows are added to
    what a site holds. A row that is already stored somewhere stays there, even if
    its renter has moved to another region since, and what is new about that renter
    joins it there. Returns
    (table_name, row_key, site) for all rows as read back.
    """
    regions = regions or ["North", "South"]
    out, work = out_folder(spark, "distribute_to_sites", out_dir), new_work_dir(spark, "placed")
    tables = {n: read_table(spark, root, n).dropDuplicates([KEYS[n]]) for n in ("renter", "rental_contract", "rental_payment")}
    homes = [(r, {"root": f"{out}/sites/{quote(r, safe='')}"}) for r in regions] + [(None, {"root": f"{out}/remainder"})]
    found, placed = [], None
    for name, table in tables.items():
        key, columns = KEYS[name], table.columns
        if placed is None:
            table = label_fragments(table, [(r, fold_key("region") == F.lit(r.strip().upper())) for r in regions], "_site")
        else:  # rentals follow their renters, payments their rentals
            table = table.join(placed, placed.columns[0], "left")
        for region, home in homes:
            try:
                held = remote_scan(spark, home, name).select(key, F.lit(region).cast("string").alias("_at"), F.lit(True).alias("_held"))
            except AnalysisException:
                continue  # the site has no such table yet
            table = (table.join(held, key, "left").withColumn("_site", F.when(F.col("_held"), F.col("_at")).otherwise(F.col("_site")))
                     .withColumn("_old", F.coalesce("_held", "_old") if "_old" in table.columns else F.col("_held")).drop("_at", "_held"))
        if "_old" not in table.columns:
            table = table.withColumn("_old", F.lit(None).cast("boolean"))
        table = write_and_read(spark, table, f"{work}/{name}")
        placed = table.select(key, "_site")
        for region, home in homes:
            remote_append(table.where(F.col("_site").eqNullSafe(F.lit(region)) & F.col("_old").isNull()).select(*columns), home, name)
            found.append(remote_scan(spark, home, name).select(
                F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.lit(region).cast("string").alias("site")))
    return reduce(DataFrame.unionByName, found)


DISTRIBUTE_TO_SITES_SQL = """
WITH n AS (SELECT DISTINCT renter_id, CASE upper(trim(region)) WHEN 'NORTH' THEN 'North' WHEN 'SOUTH' THEN 'South' END AS site
           FROM renter),
r AS (SELECT DISTINCT c.rental_id, n.site FROM rental_contract c LEFT JOIN n USING (renter_id)),
p AS (SELECT DISTINCT y.payment_id, r.site FROM rental_payment y LEFT JOIN r USING (rental_id))
SELECT 'renter' AS table_name, renter_id AS row_key, site FROM n
UNION ALL SELECT 'rental_contract', rental_id, site FROM r
UNION ALL SELECT 'rental_payment', payment_id, site FROM p
"""


def recover_site_tables(spark: SparkSession, rentals: DataFrame, payments: DataFrame, prepared: DataFrame,
                        commit_ids=None, out_dir: str | None = None) -> DataFrame:
    """Bring rentals and payments back into agreement after a site failed during commit.

    ``prepared`` holds payments that were announced but not stored, which
    leaves their rentals in doubt. Those in ``commit_ids`` get their missing
    payments; any other goes, with its rental and all its payments at every
    site. Stores the decisions and both resolved tables, and returns what is
    left per rental id.
    """
    out = out_folder(spark, "recover_site_tables", out_dir)
    commit = commit_ids if isinstance(commit_ids, DataFrame) else spark.createDataFrame(
        [(int(i),) for i in commit_ids or []], "rental_id long")
    decided = (prepared.select("rental_id").distinct()
               .join(commit.select("rental_id").distinct().withColumn("_c", F.lit(True)), "rental_id", "left")
               .select("rental_id", F.when(F.col("_c"), F.lit("commit")).otherwise(F.lit("rollback")).alias("decision")))
    decided = write_and_read(spark, decided, free_path(spark, f"{out}/decisions"))
    gone = decided.where(F.col("decision") == "rollback")
    every = payments.unionByName(prepared.select(*payments.columns)).dropDuplicates(["payment_id"])
    kept = [write_and_read(spark, t.join(gone, "rental_id", "left_anti").select(*t.columns), free_path(spark, f"{out}/{name}"))
            for name, t in (("rental_contract", rentals.dropDuplicates(["rental_id"])), ("rental_payment", every))]
    left = kept[0].select("rental_id", F.lit(True).alias("_r")).join(payment_sums(kept[1]), "rental_id", "full_outer")
    return left.select("rental_id", F.coalesce("_r", F.lit(False)).alias("has_rental"),
                       F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                       F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid"))


# Where rows are kept that belong to no region.
NO_SITE = "-"


def _at_sites(tables: dict[str, DataFrame], regions: list[str], store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Each table with ``home``, the site of each row: renters lie in their region, rentals with their renters, payments with their rentals.

    ``store`` keeps a table and returns the stored copy, so that the next table doesn't work out its owners' sites again.
    """
    own = label_fragments(tables["renter"], [(r, fold_key("region") == F.lit(r.strip().upper())) for r in regions], "home")
    out = {"renter": store("renter", own.withColumn("home", F.coalesce("home", F.lit(NO_SITE))))}
    for name, owner in (("rental_contract", "renter"), ("rental_payment", "rental_contract")):
        out[name] = store(name, tables[name].join(out[owner].select(KEYS[owner], "home"), KEYS[owner], "left").select(
            *tables[name].columns, F.coalesce("home", F.lit(NO_SITE)).alias("home")))
    return out


def sync_regional_sites(spark: SparkSession, root: str, regions: list[str] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Bring the regional sites up to date after the change log was applied and
    renters registered twice were merged, telling each site only what changed for it.

    Every table lies at ``<out>/sites/<table>``, cut by site and ranges of its key; rows
    without a region are kept there too. The first run places the stored tables. Then
    the sites are compared with the next tables by the checksum of each range: only
    ranges that differ are read and written. Returns a row for each inserted, deleted,
    moved or updated row; once the sites are up to date, another run returns none.
    """
    regions = regions or ["North", "South"]
    if NO_SITE in regions:
        raise ValueError(f"{NO_SITE!r} stands for rows without a region")
    out, work = out_folder(spark, "sync_regional_sites", out_dir), new_work_dir(spark, "synced")
    old = {n: read_table(spark, root, n).dropDuplicates([KEYS[n]]) for n in ("renter", "rental_contract", "rental_payment")}
    kept = write_and_read(spark, kept_renters(old["renter"]).where("renter_id <> kept_id"), f"{work}/merged")
    renter, rental = merge_renters(old["renter"], rental_table_after_changes(spark, root, f"{work}/rentals"), kept)
    new = _at_sites({"renter": renter, "rental_contract": rental,
                     "rental_payment": payments_after_changes(spark, root, f"{work}/payments")}, regions,
                    lambda name, rows: write_and_read(spark, rows, f"{work}/next/{name}"))
    sites = {name: PartTable(spark, f"{out}/sites/{name}", rows.schema, KEYS[name], by=("home",)) for name, rows in new.items()}

    def place(name: str, rows: DataFrame) -> DataFrame:
        if not sites[name].exists():
            sites[name].replace(rows)
        return sites[name].read()

    if not all(held.exists() for held in sites.values()):
        _at_sites(old, regions, place)
    changes, pending = [], []
    for name, rows in new.items():
        key, held = KEYS[name], sites[name]
        parts = write_and_read(spark, held.differing(rows), f"{work}/parts/{name}")
        rows = held.within(rows, parts)
        # Rows are compared by their hashes, as parts are, so that only these are exchanged.
        row = lambda side: F.struct("home", held.row_hash().alias("row")).alias(side)
        both = held.read(parts).select(key, row("old")).join(rows.select(key, row("new")), key, "full_outer")
        change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
                  .when(F.col("old.home") != F.col("new.home"), "move").when(F.col("old.row") != F.col("new.row"), "update"))
        changes.append(both.select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), change.alias("change"),
                                   *[F.nullif(f"{side}.home", F.lit(NO_SITE)).alias(f"{side}_site") for side in ("old", "new")])
                       .where("change is not null"))
        pending.append((held, rows, parts))
    # Stored first, as they can't be told any more once the sites are up to date.
    told = write_and_read(spark, reduce(DataFrame.unionByName, changes), free_path(spark, f"{out}/changes"))
    for held, rows, parts in pending:
        if not parts.isEmpty():
            held.replace(rows, parts)
    return told


SYNC_REGIONAL_SITES_SQL = f"""
WITH {LAST_CHANGE_SQL},
k AS (SELECT *, nullif(upper(trim(license_no)), '') AS key,
             CASE upper(trim(region)) WHEN 'NORTH' THEN 'North' WHEN 'SOUTH' THEN 'South' END AS home FROM (SELECT DISTINCT * FROM renter)),
m AS (SELECT renter_id, home, CASE WHEN key IS NULL THEN renter_id ELSE min(renter_id) OVER (PARTITION BY key) END AS kept_id FROM k),
r2 AS (SELECT new.* REPLACE (coalesce(m.kept_id, new.renter_id) AS renter_id) FROM new LEFT JOIN m USING (renter_id)),
p1 AS (SELECT DISTINCT * FROM rental_payment),
p2 AS (SELECT * FROM p1 WHERE rental_id NOT IN (SELECT rental_id FROM old EXCEPT SELECT rental_id FROM new)),
before AS (
  SELECT 'renter' AS t, renter_id AS id, home, '' AS body FROM m
  UNION ALL SELECT 'rental_contract', o.rental_id, m.home, CAST(o AS VARCHAR) FROM old o LEFT JOIN m USING (renter_id)
  UNION ALL SELECT 'rental_payment', p.payment_id, m.home, '' FROM p1 p LEFT JOIN old o USING (rental_id) LEFT JOIN m ON m.renter_id = o.renter_id),
after AS (
  SELECT 'renter' AS t, renter_id AS id, home, '' AS body FROM m WHERE renter_id = kept_id
  UNION ALL SELECT 'rental_contract', r.rental_id, m.home, CAST(r AS VARCHAR) FROM r2 r LEFT JOIN m USING (renter_id)
  UNION ALL SELECT 'rental_payment', p.payment_id, m.home, '' FROM p2 p LEFT JOIN r2 r USING (rental_id) LEFT JOIN m ON m.renter_id = r.renter_id)
SELECT coalesce(b.t, a.t) AS table_name, coalesce(b.id, a.id) AS row_key,
       CASE WHEN b.t IS NULL THEN 'insert' WHEN a.t IS NULL THEN 'delete'
            WHEN a.home IS DISTINCT FROM b.home THEN 'move' ELSE 'update' END AS change,
       b.home AS old_site, a.home AS new_site
FROM before b FULL OUTER JOIN after a ON a.t = b.t AND a.id = b.id
WHERE a.t IS NULL OR b.t IS NULL OR a.home IS DISTINCT FROM b.home OR a.body <> b.body
"""
