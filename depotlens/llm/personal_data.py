"""Finding personal data: mail and IP addresses, card and phone numbers.

Strict patterns with checks (digit sums, ranges) find what is surely personal.
Wide patterns propose much more: numbers with other separators or without a
plus, addresses spelt with "at" and "dot". Boosted trees judge each proposal by
its format and context. They learn from the corpus itself: proposals that hold a
sure span are examples, the others counterexamples; the trees don't see the marks
that tell the two apart, such as the plus of a phone number, so they must go by
everything else.

All of it is column expressions. Trees are fitted on all proposals, counted by their
features, and then written as an expression too, so documents are judged where they are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read

KINDS = ["email", "ip", "card", "phone"]

# In all patterns a look-behind or a possessive quantifier (++) keeps the search linear; neither changes what is found.
_LOCAL = "A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT, _DOT = r"(?: ?[(\[{] ?at ?[)\]}] ?| at )", r"(?: ?[(\[{] ?dot ?[)\]}] ?| dot )"
_NAME = "[A-Za-z0-9-]++"
# A date doesn't begin a phone number.
_DATE = r"(?:19|20)[0-9]{2}[-/. ][0-9]{1,2}[-/. ]|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2}"
WIDE = [
    ("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++ ?@ ?{_NAME}(?:(?:\.|{_DOT}){_NAME})++"),
    ("email", rf"(?<![{_LOCAL}])[{_LOCAL}]++{_AT}{_NAME}(?:{_DOT}{_NAME})++"),
    ("email", rf"(?<![{_LOCAL}])[{_LOCAL}]++ ?[(\[{{] ?at ?[)\]}}] ?{_NAME}(?:\.{_NAME})++"),
    ("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:(?:\.|\[\.\])[0-9]++){3}"),
    ("ip", (r"(?=[0-9A-Fa-f])(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){0,5}:)"
            r"[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")),
    ("card", r"[0-9](?:[ ._/-]{0,2}[0-9])++"),
    # Numbers in a row hide each other from the pattern above.
    ("card", r"[0-9](?<![0-9]{2})(?:[0-9]{11,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})(?![0-9])"),
    ("phone", rf"(?<![0-9])(?:\+ ?)?\(?(?!{_DATE})[0-9](?:[ ()./-]{{0,3}}[0-9])++"),
    ("phone", r"(?<![0-9])(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"),
]
# How many digits numbers have.
DIGITS = {"card": (12, 19), "phone": (9, 15)}
# What a text must have before the patterns of a kind are tried at all.
HINTS = {"email": r"@|[ (\[{]at[ )\]}]", "ip": r"[0-9]\[?\.|:[0-9A-Fa-f]{0,4}:", "card": "[0-9]", "phone": "[0-9]"}
# Words that often stand before personal data.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach)\b", "ip": r"(?i)\b(?:ip|host|server|address|client|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|debit|pay)\b", "phone": r"(?i)\b(?:phone|tel|call|fax|mobile|cell|dial|text)\b",
}
# Characters before a proposal in which a cue counts.
CUE_REACH = 24

# A few unusual spellings without a strict pattern aren't enough for a branch of their own.
LEAST_IN_BRANCH = 10
# Share of a kind's held-out proposals above its threshold that must be personal data.
PRECISION = 0.98
FEATURES = ["email", "ip", "card", "phone", "digits", "longest_group", "touches_before", "touches_after",
            "quoted", "cue", "valid"]


def _count(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among those listed."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]++", ""))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]++", "")


def _luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the check of card numbers."""
    numbers = F.transform(F.split(F.reverse(_digits(text)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(numbers, lambda n, i: F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, n: total + n) % 10 == 0


def _is_valid(kind: str, text: Column) -> Column:
    """The checks beyond the pattern."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        small = lambda p: (F.char_length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(text, r"[^0-9]++"), lambda p: small(F.regexp_replace(p, "^0++", "")))
    in_range = _count(text, "0-9").between(*DIGITS[kind])
    # Long runs of digits are refused before their sum is taken.
    return F.when(in_range, _luhn(text)).otherwise(False) if kind == "card" else in_range


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Where a pattern occurs: structs of ``start``, ``end`` (exclusive, in characters) and ``value``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    spans = "array<struct<start:int,end:int,value:string>>"
    step = lambda done, x: F.struct(
        (done["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("at"),
        F.concat(done["out"], F.array(F.struct(
            (done["at"] + F.char_length(x["gap"])).alias("start"),
            (done["at"] + F.char_length(x["gap"]) + F.char_length(x["value"])).alias("end"), x["value"].alias("value")))).alias("out"))
    pairs = F.transform(found, lambda value, i: F.struct(F.get(gaps, i).alias("gap"), value.alias("value")))
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("out")),
                         step, lambda done: done["out"])
    # Most texts have no match, and most of them show it in a quick search.
    some = F.regexp_like(text, F.lit(HINTS[kind])) & F.regexp_like(text, F.lit(pattern))
    return F.when(some, walked).otherwise(F.array().cast(spans))


def _sure(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, kind, STRICT[kind]), lambda m: _is_valid(kind, m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"]))


def sure_spans(text: Column) -> Column:
    """Spans that the strict patterns find, leftmost first for each kind: ``start``, ``kind`` (an index into ``KINDS``), ``end``."""
    return F.array_sort(F.concat(*[_sure(text, kind) for kind in KINDS]))


def _proposed(text: Column, kind: str, pattern: str) -> Column:
    def describe(m: Column) -> Column:
        value = m["value"]
        runs = F.filter(F.split(value, "[^0-9A-Za-z]++"), lambda r: r != "")
        reach = F.least(m["start"], F.lit(CUE_REACH))
        before, after = F.substring(text, m["start"] + 1 - reach, reach), F.substring(text, m["end"] + 1, F.lit(1))
        valid = F.lit(1)
        if kind == "card":
            valid = _luhn(value).cast("int")
        elif kind == "ip":
            valid = (F.contains(value, F.lit(":")) | _is_valid("ip", value)).cast("int")
        values = {k: F.lit(k == kind) for k in KINDS} | {
            # Phone numbers with and without a country code should look alike.
            "digits": F.least(_count(value, "0-9"), F.lit(20)) if kind == "card" else F.lit(0),
            "longest_group": F.least(F.coalesce(F.array_max(F.transform(runs, F.char_length)), F.lit(0)), F.lit(30)),
            "touches_before": F.regexp_like(before, F.lit(r"[\p{L}0-9_]\z")),
            "touches_after": F.regexp_like(after, F.lit(r"[\p{L}0-9_]")),
            "quoted": F.regexp_like(before, F.lit("[\"'=:#/] ?\\z")),
            "cue": F.regexp_like(before, F.lit(CUES[kind])), "valid": valid}
        return F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"],
                        F.array(*[values[f].cast("double") for f in FEATURES]).alias("features"), F.xxhash64(value, before).alias("draw"))

    found = _matches(text, kind, pattern)
    if kind in DIGITS:
        found = F.filter(found, lambda m: _count(m["value"], "0-9").between(*DIGITS[kind]))
    return F.transform(found, describe)


def proposals(text: Column) -> Column:
    """Spans that may be personal data, with the features that the trees use."""
    return F.concat(*[_proposed(text, *wide) for wide in WIDE])


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


@dataclass
class Judge:
    """Boosted trees and, for each kind, the score from which on a proposal is personal data."""

    trees: list
    thresholds: dict[int, float]

    def score(self, features: Column) -> Column:
        """The trees' weighted votes; above 0 speaks for personal data."""
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, most, left, right = node
            return F.when(features[feature] <= most, walk(left)).otherwise(walk(right))

        total = F.lit(0.0)
        for tree in self.trees:
            total = total + walk(tree)
        return total

    def accepts(self, kind: Column, score: Column) -> Column:
        least = F.coalesce(*[F.when(kind == k, F.lit(t)) for k, t in self.thresholds.items()], F.lit(float("inf")))
        return score >= least


def _tree(node, weight: float):
    """A fitted tree as nested tuples with the weighted votes at its leaves."""
    if node.subtreeDepth() == 0:
        return float(node.prediction() * weight)
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def fit(found: DataFrame) -> Judge | None:
    """Learn from ``found``, stored rows with ``sure`` spans and ``proposals``; None if there is nothing to tell apart.

    All different proposals are used, of which a fifth sets the thresholds. Features take few
    values, so the trees read a short table of how often each combination occurs.
    """
    spark = found.sparkSession
    sure = lambda p: F.exists("sure", lambda s: (s["kind"] == p["kind"]) & _overlap(s, p))
    spans = found.select(F.explode(F.transform("proposals", lambda p: F.struct(
        p["kind"].alias("kind"), p["features"].alias("features"), sure(p).cast("double").alias("label"),
        p["draw"].alias("draw")))).alias("p")).select("p.*")
    # What stands in many copies of a text counts once.
    once = spans.groupBy("kind", "draw").agg(F.min(F.struct("features", "label")).alias("p"))
    table = once.groupBy("kind", "p.label", "p.features", (F.pmod("draw", F.lit(5)) == 0).alias("held_out")).agg(F.count("*").alias("times"))
    # In one order, so that reruns give the same trees.
    table = write_and_read(spark, table.coalesce(1).sortWithinPartitions(*table.columns), new_work_dir(spark, "spans"))
    table = table.withColumn("features", array_to_vector("features"))
    examples = table.where("not held_out")
    seen = examples.groupBy("label").agg(F.sum("times").alias("times")).collect()
    if len(seen) < 2:
        return None
    least = min(0.49, LEAST_IN_BRANCH / sum(row["times"] for row in seen))
    model = GBTClassifier(maxDepth=3, maxIter=12, seed=1, maxBins=64, weightCol="times", minWeightFractionPerNode=least).fit(examples)
    judge = Judge([_tree(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)], {})
    scores = (table.where("held_out").select("kind", "label", "times", judge.score(vector_to_array("features")).alias("score"))
              .groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("times")).alias("good"), F.sum("times").alias("all"))
              .orderBy(F.desc("score")).collect())  # at most one for each combination of features
    for kind in range(len(KINDS)):
        good = total = 0
        own = [row for row in scores if row["kind"] == kind]
        for row, worse in zip(own, [*own[1:], None]):
            good, total = good + row["good"], total + row["all"]
            if good >= PRECISION * total:
                # Halfway to the next score that was seen, but never where the trees vote against.
                judge.thresholds[kind] = max(0.0, (row["score"] + worse["score"]) / 2 if worse else 0.0)
    return judge


def find_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add ``sure`` and ``spans`` to each row: personal data by the strict patterns, and with what the trees accept.

    Both are arrays of ``start``, ``kind`` and ``end`` in order. Accepted
    proposals never overlap sure spans; of two that overlap, the better one stays.
    A null text has none. Columns of ``docs`` come back as the struct ``doc``.
    """
    spark = docs.sparkSession
    value = F.coalesce(docs[text], F.lit(""))
    found = write_and_read(spark, docs.select(F.struct(*[docs[c] for c in docs.columns if c != text]).alias("doc"),
                                              sure_spans(value).alias("sure"), proposals(value).alias("proposals")),
                           new_work_dir(spark, "personal"))
    judge = fit(found)
    if judge is None:
        return found.select("doc", "sure", F.col("sure").alias("spans"))
    free = F.filter("proposals", lambda p: ~F.exists("sure", lambda s: _overlap(s, p)))
    scored = F.transform(free, lambda p: F.struct((-judge.score(p["features"])).alias("order"), p["start"].alias("start"),
                                                  p["kind"].alias("kind"), p["end"].alias("end")))
    good = F.array_sort(F.filter(scored, lambda p: judge.accepts(p["kind"], -p["order"])))
    kind = "array<struct<start:int,kind:int,end:int>>"
    added = F.aggregate(good, F.array().cast(kind), lambda kept, p: F.when(F.exists(kept, lambda k: _overlap(k, p)), kept).otherwise(
        F.concat(kept, F.array(F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end"))))))
    return found.select("doc", "sure", F.array_sort(F.concat("sure", added)).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, parted by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
