"""Row changes: applying an ordered change log, diffing table versions and
numbering new rows.

Parquet tables have no UPDATE, DELETE or MERGE, so every operator here is a
pure transformation that returns the next version of a table; the caller
writes it to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.operators.ordered import number_rows
from depotlens.sources.schemas import IMAGE_FIELDS

RENTAL_COLUMNS = ["rental_id", *IMAGE_FIELDS, "booked_at"]


def distinct_changes(change: DataFrame) -> DataFrame:
    """One row per ``seq``: rows repeating a seq are re-deliveries of one change."""
    return change.dropDuplicates(["seq"])


def applicable(changes: DataFrame) -> DataFrame:
    """Changes that can be applied: I and U need an after image, D a before image."""
    op = F.col("op")
    return changes.where(
        (op.isin("I", "U") & F.col("after").isNotNull())
        | ((op == "D") & F.col("before").isNotNull()))


def last_change_per_rental(changes: DataFrame) -> DataFrame:
    """The last applicable change of each rental: (rental_id, last_seq, last_op, last_after).

    A grouped ``max_by`` is combined map-side, so a rental changed many
    times costs no more shuffle than one changed once.
    """
    return (applicable(changes).groupBy("rental_id")
            .agg(F.max("seq").alias("last_seq"),
                 F.max_by(F.struct("op", "after"), "seq").alias("_last"))
            .select("rental_id", "last_seq", F.col("_last.op").alias("last_op"),
                    F.col("_last.after").alias("last_after")))


def apply_last_changes(rentals: DataFrame, last: DataFrame) -> DataFrame:
    """Merge per-rental last changes into distinct rental rows.

    Rentals untouched keep their row; I and U replace it with the after image
    (booked_at kept from the stored row, NULL for new rentals); D removes it.
    """
    j = rentals.join(last, "rental_id", "full_outer")
    changed = F.col("last_op").isNotNull()
    cols = [F.col("rental_id")]
    for f in IMAGE_FIELDS:
        cols.append(F.when(changed, F.col(f"last_after.{f}")).otherwise(F.col(f)).alias(f))
    cols.append(F.col("booked_at"))
    return (j.where(~changed | (F.col("last_op") != "D")).select(*cols))


def apply_change_log(rentals: DataFrame, changes: DataFrame) -> DataFrame:
    """The rental table after applying the change log in seq order.

    ``rentals`` are distinct stored rows; ``changes`` hold one row per seq.
    Only the last applicable change of a rental decides its final row, so the
    log is reduced with one grouped aggregate and merged with one join.
    """
    return apply_last_changes(rentals, last_change_per_rental(changes))


def image_of(prefix: str | None = None) -> Column:
    """The six image columns of a rental row (or of ``prefix.*``) as one struct."""
    src = (lambda f: F.col(f"{prefix}.{f}")) if prefix else F.col
    return F.struct(*[src(f).alias(f) for f in IMAGE_FIELDS])


def fields_differ(left: str, right: str, fields: list[str]) -> Column:
    """Array of the field names, ascending, whose values differ null-safely."""
    names = sorted(fields)
    flags = [F.when(~F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")), F.lit(f)) for f in names]
    return F.array_compact(F.array(*flags))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "rental_id") -> DataFrame:
    """Row differences between two keyed versions: insert, delete or update."""
    o = old.select(key, image_of().alias("before"))
    n = new.select(key, image_of().alias("after"))
    j = o.join(n, key, "full_outer")
    change = (F.when(F.col("before").isNull(), F.lit("insert"))
               .when(F.col("after").isNull(), F.lit("delete"))
               .when(F.size(fields_differ("before", "after", IMAGE_FIELDS)) > 0, F.lit("update")))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
             .select(key, "change", "before", "after"))


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Differences between two keyless versions where identical rows are
    separate items: per distinct row value, copies ``removed`` and ``added``.

    Both sides are counted per row value first (map-side combined), then the
    counts are joined null-safely on every column.
    """
    cols = old.columns
    m = old.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    m = m.select(*[F.col(c).alias(f"_o_{c}") for c in cols], "_m")
    n = new.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    n = n.select(*[F.col(c).alias(f"_n_{c}") for c in cols], "_n")
    cond = [F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in cols]
    j = m.join(n, cond, "full_outer")
    picked = [F.when(F.col("_m").isNotNull(), F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}")).alias(c)
              for c in cols]
    mm, nn = F.coalesce(F.col("_m"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0))
    return (j.select(*picked, mm.alias("m"), nn.alias("n"))
             .where(F.col("m") != F.col("n"))
             .select(*cols,
                     F.greatest(F.col("m") - F.col("n"), F.lit(0)).cast("long").alias("removed"),
                     F.greatest(F.col("n") - F.col("m"), F.lit(0)).cast("long").alias("added")))


def number_inserts(inserts: DataFrame, last_id: int | Column, out_col: str = "new_rental_id") -> DataFrame:
    """Give inserts gap-free ids last_id + 1, last_id + 2, ... in seq order."""
    start = (last_id + F.lit(1)) if isinstance(last_id, Column) else last_id + 1
    return number_rows(inserts, "seq", out_col, start)
