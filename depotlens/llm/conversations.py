"""Repairing the order of turns in conversations.

A conversation should have an optional system turn and then user and assistant
turns by turns. Every way of editing one into that form is a path through a
lattice: one node for each position and state, one arc for each edit. The
cheapest path is found by auction: each node has a price, a path grows along arcs
that its end can pay for, and where none is left the price rises and the path
gives way. Auctions start at the last position. Prices that have converged there
hold for all earlier ones, so a conversation needs four bytes for each turn,
however long it is. Among arcs that are exactly paid for, the first letter wins.

The rows of one conversation are read in order as a stream; texts stay on disk
until their turn comes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotlens.session import new_work_dir
from depotlens.sources.tables import write_and_read

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States: nothing yet, after a system turn, after a user turn, after an assistant turn. The first and last may end.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = {START, ASSISTANT}
# Where each state goes with a turn of the next role in order.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# Faults of a turn, of which the first that fits counts.
NO_FAULT, BLANK, DUPLICATE, CUT = range(4)
_PLAN = "key {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@lru_cache(maxsize=None)
def settle(initial: int, fault: int, after: tuple[int, ...] | None) -> tuple[tuple[int, ...], str]:
    """Prices of the four states before a turn, and the letter of the edit that each should begin with.

    ``initial`` is the state that the turn's role leads to, 0 for an unknown
    role; ``after`` has the prices behind the turn, or is None at the end. A
    price is the cost of the cheapest edits from there on.
    """
    def arcs(state: int) -> list[tuple[int, str, int | None]]:
        """What edits cost, with the price they lead to if it's known, their letter, and the state on this side of the turn."""
        out = [(INSERT, "I", _NEXT[state])]
        if after is None:
            return out + ([(0, "", None)] if state in _ENDS else [])
        out.append((DELETE + after[state], "D", None))
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED if fault == CUT else 0
            if initial and (initial == _NEXT[state] or (initial, state) == (SYSTEM, START)):
                out.append((extra + after[initial], "K", None))
            out.append((REROLE + extra + after[_NEXT[state]], "R", None))
        return out

    price, converged = [0] * 4, set()
    bid = lambda arc: arc[0] + (price[arc[2]] if arc[2] is not None else 0)
    for origin in range(4):
        path = [origin]
        while path[-1] not in converged:
            best = min(arcs(path[-1]), key=bid)
            if price[path[-1]] < bid(best):
                price[path[-1]] = bid(best)
                if len(path) > 1:
                    path.pop()
            elif best[2] is None:
                break
            else:
                path.append(best[2])
        converged.add(origin)
    return tuple(price), "".join(min(a[1] for a in arcs(s) if bid(a) == price[s]) or "." for s in range(4))


def cheapest_edits(initials: bytes, faults: bytes) -> tuple[int, str]:
    """The cost of the cheapest edits of a conversation and their letters: Delete, Insert, Keep or Rerole."""
    price, letters = settle(0, 0, None)
    spent, steps = 0, [letters]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        # Only differences matter to earlier turns, and there are few of them.
        least = min(price)
        spent += least
        price, letters = settle(initial, fault, tuple(p - least for p in price))
        steps.append(letters)
    audit, state, at = [], START, 0
    while (letter := steps[-1 - at][state]) != ".":
        audit.append(letter)
        if letter == "K":
            state = initials[at]
        elif letter != "D":
            state = _NEXT[state]
        at += letter != "I"
    return spent + price[START], "".join(audit)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, whose turns follow one another."""
    key, rows = None, None

    def plan() -> list:
        initials, faults, turns, illegal = rows
        count = [faults.count(f) for f in (BLANK, DUPLICATE, CUT)]
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        return [gaps, *count, illegal, *cheapest_edits(bytes(initials), bytes(faults))]

    kind = None
    for batch in batches:
        kind, done = batch.schema.field("key").type, []
        keys = batch["key"]
        for i, (at, turn, initial, fault, illegal) in enumerate(zip(
                *(batch[c].to_pylist() for c in ("at", "turn", "initial", "fault", "illegal")))):
            if at == 1:
                if rows:
                    done.append((key, plan()))
                key, rows = keys[i], [bytearray(), bytearray(), None, 0]
            rows[0].append(initial)
            rows[1].append(fault)
            rows[3] += illegal
            if turn is not None:
                low, high, n = rows[2] or (turn, None, 0)
                rows[2] = (low, turn, n + (turn != high))
        if done:
            yield _table(done, kind)
    if rows:
        yield _table([(key, plan())], kind)


def _table(done: list, kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*(values for _, values in done)))
    return pa.record_batch([pa.array([k.as_py() for k, _ in done], kind), *map(pa.array, columns)],
                           names=[c.split()[0] for c in _PLAN.split(", ")])


def plan_repairs(rows: DataFrame, key: str, turn: str, role: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Find the faults of each conversation and the cheapest edits that mend them.

    Returns a row for each conversation, and the stored turns in their order.
    ``blank`` turns have no text but white space, ``duplicate`` ones repeat an
    earlier role and text, ``truncated`` ones don't end in a full stop, question
    or exclamation mark; the first of these counts. ``audit`` has a letter for each edit. ``gaps`` counts missing turn
    numbers, ``illegal`` neighbours whose roles may not follow each other.

    Turns are ordered by number, nulls first, equal ones by role and text. A null
    role or text counts as one space. Rows with a null key are one conversation.
    """
    spark = rows.sparkSession
    given = rows.select(rows[key].alias("key"), rows[turn].cast("long").alias("turn"),
                        F.coalesce(rows[role], F.lit(" ")).alias("role"), F.coalesce(rows[text], F.lit(" ")).alias("text"))
    given = given.withColumn("digest", F.md5("text")).repartition("key")
    order = [F.col("turn").asc_nulls_first(), "role", "digest"]
    copy = F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy(order[0]))
    given = given.withColumn("copy", copy)
    turns = Window.partitionBy("key").orderBy(*order, "copy")
    initial = F.substring("role", 1, 1)
    end = F.regexp_extract("text", "([^ \\t-\\r])[ \\t-\\r]*+\\z", 1)
    follows = F.concat(F.lag(initial).over(turns), initial)
    ordered = given.select(
        "key", F.row_number().over(turns).cast("long").alias("at"), "turn", "role", "text",
        F.coalesce(*[F.when(initial == letter, state) for letter, state in _INITIAL.items()], F.lit(0)).alias("initial"),
        F.when(end == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), CUT)
        .otherwise(NO_FAULT).alias("fault"),
        F.coalesce(~follows.isin("su", "ua", "au"), F.lit(False)).cast("int").alias("illegal"))
    ordered = write_and_read(spark, ordered, new_work_dir(spark, "turns"))
    kind = ordered.schema["key"].dataType.simpleString()
    plans = (ordered.drop("role", "text").repartition("key").sortWithinPartitions("key", "at")
             .mapInArrow(_plans, _PLAN.format(key=kind)))
    return write_and_read(spark, plans, new_work_dir(spark, "repairs")), ordered


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that remain, and new ones. Each conversation begins with a row that has its edits."""
    audit, step, state, at = "", 0, START, 0
    for batch in batches:
        keys, out = [], []

        def insert(row: int) -> None:
            nonlocal step, state, at
            while audit[step:step + 1] == "I":
                state, at, step = _NEXT[state], at + 1, step + 1
                keys.append(row)
                out.append((at, _ROLE[state], ""))

        for row, (kind, role, text, edits, initial) in enumerate(zip(
                *(batch[c].to_pylist() for c in ("kind", "role", "text", "audit", "initial")))):
            if kind == 0:
                audit, step, state, at = edits, 0, START, 0
                insert(row)
                continue
            letter, step = audit[step], step + 1
            if letter != "D":
                state = initial if letter == "K" else _NEXT[state]
                at += 1
                keys.append(row)
                out.append((at, role if letter == "K" else _ROLE[state], text))
            insert(row)
        if out:
            yield pa.record_batch([batch["key"].take(pa.array(keys)), *map(pa.array, zip(*out))],
                                  names=["key", "at", "role", "text"])


def repair(plans: DataFrame, ordered: DataFrame) -> DataFrame:
    """Carry out the planned edits: rows of ``key``, ``at`` (1, 2, 3 ...), ``role`` and ``text``.

    The rows of a conversation follow one another in order, within one partition.
    """
    heads = plans.select("key", F.lit(0).alias("kind"), F.lit(0).cast("long").alias("place"), F.lit(None).cast("string").alias("role"),
                         F.lit(None).cast("string").alias("text"), "audit", F.lit(0).alias("initial"))
    turns = ordered.select("key", F.lit(1), "at", "role", "text", F.lit(None).cast("string"), "initial")
    kind = ordered.schema["key"].dataType.simpleString()
    return (heads.union(turns).repartition("key").sortWithinPartitions("key", "kind", "place")
            .mapInArrow(_edited, f"key {kind}, at long, role string, text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest = None, None
    for batch in batches:
        done = []
        for i, (at, role, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("at", "role", "text")))):
            if at == 1:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = batch["key"][i].as_py(), hashlib.sha256()
            digest.update(f"{'' if at == 1 else chr(10)}{role}:{text}".encode())
        if done:
            yield pa.record_batch([pa.array([k for k, _ in done], batch["key"].type), pa.array([d for _, d in done])],
                                  names=["key", "sha256"])
        last = batch["key"].type
    if digest:
        yield pa.record_batch([pa.array([key], last), pa.array([digest.hexdigest()])], names=["key", "sha256"])


def checksums(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation as lines of ``role:text``; ``repaired`` must come right from ``repair``."""
    kind = repaired.schema["key"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"key {kind}, sha256 string")
