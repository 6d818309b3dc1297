"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes *good* or *bad*, or
abstains. No rule decides alone: expectation-maximisation estimates how often
each rule is right from how the rules agree over the whole corpus, and a
document is kept when its posterior probability of being good is high enough.

Texts are measured in one scan. All that the estimation needs is how many
documents cast each combination of votes, a table whose size depends on the
number of rules and not on the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotlens.llm.words import (SPACED, hash_spans, hash_words, mix, slices, split_words, text_bytes,
                                 windows)

SYMBOLS = "#*$%&|<>"

MEASURES = pa.struct([(name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_alpha_words")])
MEASURES_DDL = ", ".join(f"{f.name} long" for f in MEASURES)


@dataclass(frozen=True)
class Rule:
    """Votes good while ``value`` lies within ``good``, bad outside ``neutral``, and abstains between.

    A rule without ``good`` looks for a defect: it votes bad where it finds
    one and abstains otherwise, as texts without that defect may have others.
    ``value`` is computed from the struct of measures; null makes the rule abstain.
    """

    name: str
    value: Callable[[Column], Column]
    neutral: tuple[float, float]
    good: tuple[float, float] | None = None


def _share(part: str, whole: str) -> Callable[[Column], Column]:
    return lambda m: F.try_divide(m[part].cast("double"), m[whole].cast("double"))


# Bounds for prose in European languages.
RULES = (
    Rule("length", lambda m: m["n_words"].cast("double"), (20, 1e18)),
    Rule("word_length", _share("word_chars", "n_words"), (2.5, 12), good=(4.4, 7)),
    Rule("symbols", _share("n_symbols", "n_words"), (0, 0.2), good=(0, 0.02)),
    Rule("alphabetic", _share("n_alpha_words", "n_words"), (0.8, 1), good=(0.95, 1)),
    Rule("repeated_lines", _share("n_dup_lines", "n_lines"), (0, 0.3)),
    Rule("repeated_windows", _share("n_repeat_words", "n_words"), (0, 0.2)),
    Rule("variety", lambda m: F.try_divide(m["n_distinct_words"].cast("double"), F.sqrt(m["n_words"].cast("double"))),
         (3, 1e18)),
)


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items that belong to rows: which equal another item of their row, and which an earlier one."""
    key = hashes ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twice, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later


def _measure(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    n, row, data = len(texts), words.row, words.data
    count = lambda rows: np.bincount(rows, minlength=n)
    hashes = hash_words(words)
    starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbol = np.concatenate([[0], np.cumsum(np.isin(np.arange(256), list(SYMBOLS.encode()))[data])])
    letters = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128))])

    gram, at = windows(hashes, words.first, 3)
    twice, _ = _repeats(row[at], gram)
    in_repeat = np.zeros(len(hashes), bool)
    for k in range(3):
        in_repeat[at[twice] + k] = True

    # Lines end at \n or at the end of the row; only those with a word count.
    newline = np.flatnonzero(data[:-8] == 10)
    begin = np.unique(np.concatenate([words.rows[:-1], newline + 1]))
    begin = begin[begin < words.rows[-1]]
    stop = np.append(begin[1:], words.rows[-1])
    stop = stop - (data[stop - 1] == 10)
    used = np.searchsorted(words.start, stop) > np.searchsorted(words.start, begin)
    begin, stop = begin[used], stop[used]
    line_row = np.searchsorted(words.rows, begin, "right") - 1
    _, later_line = _repeats(line_row, hash_spans(data, begin, stop))

    _, later_word = _repeats(row, hashes)
    per_word = lambda total: np.bincount(row, total[words.end] - total[words.start], n)
    alpha = 2 * (letters[words.end] - letters[words.start]) > words.end - words.start
    columns = [words.counts, per_word(starts_char), symbol[words.rows[1:]] - symbol[words.rows[:-1]], count(line_row),
               count(line_row[later_line]), count(row[in_repeat]), count(row[~later_word]), count(row[alpha])]
    return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], fields=list(MEASURES))


def measures(text: Column) -> Column:
    """Measures of a text as a struct of counts; a null or empty text has zeros.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines
    with a word that equal an earlier line, and ``n_repeat_words`` the words
    inside a three-word window that the text has at least twice.
    """
    @F.arrow_udf(MEASURES_DDL)
    def measure(texts: pa.Array) -> pa.Array:
        parts = [_measure(part) for part in slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], MEASURES)

    return measure(text)


def vote(rule: Rule, measured: Column) -> Column:
    """1 for good, -1 for bad, 0 where the rule abstains; a text without words gets no votes."""
    value = rule.value(measured)
    silent = measured["n_words"].isNull() | (measured["n_words"] == 0) | value.isNull()
    good = value.between(*rule.good) if rule.good else F.lit(False)
    return F.when(silent, 0).when(good, 1).when(value.between(*rule.neutral), 0).otherwise(-1)


def estimate(votes: np.ndarray, counts: np.ndarray, prior: float = 0.8, accuracy: float = 0.8,
             rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log-odds of *good* before any vote, and what each rule's vote adds to them.

    ``votes`` holds combinations of votes, one row each, and ``counts`` how
    many documents cast them. The second result has a row for each rule and
    the columns bad, abstains, good. Per class, a rule's outcomes have
    probabilities that EM estimates, starting from rules that are right with
    probability ``accuracy`` when they vote. Pseudo-documents worth a
    hundredth of the corpus, which vote as at the start, keep *good* and *bad*
    from changing places.
    """
    total = counts.sum()
    outcome = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    seen = (outcome * counts[:, None, None]).sum(axis=0) / max(total, 1)
    cast, silent = 1 - seen[:, 1], seen[:, 1]
    start = np.stack([np.stack([cast * (1 - p), silent, cast * p], axis=1) for p in (accuracy, 1 - accuracy)])
    pseudo = 0.01 * total * start + 1e-3
    chance, good = pseudo / pseudo.sum(axis=2, keepdims=True), prior
    for _ in range(rounds if total else 0):
        odds = np.log(good / (1 - good)) + np.einsum("nro,ro->n", outcome, np.log(chance[0] / chance[1]))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        weight = np.stack([posterior, 1 - posterior], axis=1) * counts[:, None]
        chance = np.einsum("nc,nro->cro", weight, outcome) + pseudo
        chance /= chance.sum(axis=2, keepdims=True)
        good = float((weight[:, 0].sum() + 0.01 * total * prior) / (1.01 * total))
    return float(np.log(good / (1 - good))), np.log(chance[0] / chance[1])


def quality_probability(docs: DataFrame, measured: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The posterior probability that a row of ``docs`` is good, as a column over ``docs``.

    ``measured`` names the column that ``measures`` made. This reads ``docs``
    once to see how the rules vote, so callers store it first. A text on which
    every rule abstains gets a probability near the share of good documents.
    """
    votes = [vote(rule, docs[measured]) for rule in rules]
    found = docs.groupBy(*[v.alias(f"v{i}") for i, v in enumerate(votes)]).count().collect()  # at most 3 ** len(rules)
    table = np.array([tuple(r) for r in found], float).reshape(-1, len(rules) + 1)
    odds, adds = estimate(table[:, :-1], table[:, -1])
    total = F.lit(odds)
    for v, (bad, silent, good) in zip(votes, adds.tolist()):
        total += F.when(v == 1, good).when(v == -1, bad).otherwise(silent)
    return 1 / (1 + F.exp(-total))
