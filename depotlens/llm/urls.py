"""Judging pages by their addresses.

Paths of a host form a tree, as deep as the paths are long; a segment that comes
again in a path counts once, as crawlers caught in a loop repeat theirs without
end. Segments that vary from page to page become wildcards. Branches whose share
of bad pages is like that of the rest of their host are merged; one that is unlike
the rest stands by itself. A branch is rejected if its smoothed share of bad pages
is too high. Hosts without labels fall back to the share over all pages. Everything
is a grouped count, so a host with most of the pages is no harder than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read

# A segment keeps its name if at least this many pages have it; one with fewer varies from page to page.
NAMED_PAGES = 10
# Pages worth of evidence that the overall share counts for.
PRIOR_PAGES = 5.0
# Standard errors between the shares of bad pages from which a branch is unlike the rest of its host.
UNLIKE_ERRORS = 2.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for null or without ``://``. Only A to Z are lower-cased."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule like ``example.org/en/`` fits that host and its subdomains where the
    path begins with ``/en/``.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        own = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fits.append(F.when(own, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))))
    return F.coalesce(*fits)


def _rate(bad: Column, seen: Column, prior: Column) -> Column:
    return (bad + PRIOR_PAGES * prior) / (seen + PRIOR_PAGES)


def reject_templates(pages: DataFrame, host: str, path: str, bad: str, most_bad: float = 0.5) -> DataFrame:
    """Add ``template`` and ``rejected`` to pages.

    ``bad`` is 1 or 0 for labelled pages and null for others. Null hosts and
    paths count as empty. ``pages`` should be a stored table.
    """
    parts = F.array_distinct(F.filter(F.split(F.coalesce(F.col(path), F.lit("")), "/"), lambda s: s != ""))
    rows = pages.select(F.struct("*").alias("page"), F.coalesce(F.col(host), F.lit("")).alias("host"), parts.alias("parts"),
                        F.col(bad).cast("double").alias("bad"), F.lit("").alias("template"))
    done, depth = [], 0
    further = lambda: rows.where(F.size("parts") > depth)
    # Below a node with few pages no segment can keep its name.
    while not further().groupBy("host", "template").count().where(F.col("count") >= NAMED_PAGES).isEmpty():
        done.append(rows.where(F.size("parts") <= depth))
        rows = further().withColumn("segment", F.get("parts", F.lit(depth)))
        named = rows.groupBy("host", "template", "segment").count().where(F.col("count") >= NAMED_PAGES).select(
            "host", "template", "segment", F.lit(True).alias("named"))
        rows = rows.join(named, ["host", "template", "segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.when(F.col("named"), F.col("segment")).otherwise("*"))).drop("named", "segment")
        # Stored, so that the plan stays short however long the paths are.
        rows = write_and_read(pages.sparkSession, rows, new_work_dir(pages.sparkSession, "templates"))
        depth += 1
    rows = rows.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("parts") - depth)))
    rows = reduce(DataFrame.unionByName, done, rows)
    leaves = rows.groupBy("host", "template").agg(F.sum("bad").alias("bad"), F.count("bad").alias("seen"))
    overall = F.lit(pages.agg(F.avg(F.col(bad).cast("double"))).first()[0] or 0.0)
    leaves = leaves.withColumn("bad", F.coalesce("bad", F.lit(0.0)))
    hosts = leaves.groupBy("host").agg(F.sum("bad").alias("host_bad"), F.sum("seen").alias("host_seen"))
    leaves = leaves.join(hosts, "host")
    # Two shares are compared by their difference, in standard errors under the assumption that they are the same.
    rest_bad, rest_seen, share = F.col("host_bad") - F.col("bad"), F.col("host_seen") - F.col("seen"), F.col("host_bad") / F.col("host_seen")
    error = F.sqrt(share * (1 - share) * (1 / F.col("seen") + 1 / rest_seen))
    unlike = F.when((F.col("seen") > 0) & (rest_seen > 0), F.abs(F.col("bad") / F.col("seen") - rest_bad / rest_seen) > UNLIKE_ERRORS * error)
    leaves = leaves.withColumn("branch", F.when(unlike, F.col("template")).otherwise(F.lit("")))
    merged = leaves.groupBy("host", "branch", unlike.eqNullSafe(True).alias("alone")).agg(
        (_rate(F.sum("bad"), F.sum("seen"), overall) >= most_bad).alias("rejected"))
    leaves = leaves.withColumn("alone", unlike.eqNullSafe(True)).join(merged, ["host", "branch", "alone"]).select("host", "template", "rejected")
    return rows.join(leaves, ["host", "template"]).select("page", "template", "rejected")
