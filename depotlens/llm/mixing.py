"""Mixing overlapping sources to target weights.

A document may belong to several sources. Documents with the same membership
form one pattern, and a min-cost flow routes the words of the patterns to what
each source should supply. Repeating text costs more each time, so the flow
repeats as little as it can. Then seeded draws choose the documents that get
one copy more than others of their pattern.

Only sums leave the executors: per pattern, per range of draws, and two kinds
of documents that are few: those so long that a source could miss its target by
them, which are placed first, and those around the point where it has enough.
"""

from __future__ import annotations

from collections import Counter, deque
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAW_BITS = 60
# Documents of a cell that are weighed one by one on the driver; more are first narrowed down by sums.
TAIL_ROWS = 1000
SPLIT_BITS = 12


def share_out(sizes: dict, weights: dict, most: int) -> dict:
    """Share the sum of ``sizes`` by ``weights``, but give no source over ``most`` times its size.

    What a full source can't take goes to the others by weight, again until none is over.
    """
    left, open_, out = float(sum(sizes.values())), dict(weights), {}
    while open_:
        total = sum(open_.values())
        full = [s for s in open_ if left * open_[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * w / total for s, w in open_.items()}
        for s in full:
            out[s] = float(most * sizes[s])
            del open_[s]
        left -= sum(out[s] for s in full)
    return out


def route(patterns: dict[str, tuple[int, list]], quotas: dict, most: int) -> dict[tuple[str, object], int]:
    """Words that each pattern supplies to each of its sources.

    ``patterns`` maps a pattern to its size and its sources. The n-th use of a
    pattern's text costs n for each word. Paths of least cost are filled one
    after another until every quota is met or nothing more can reach it.
    """
    names = ["from", "to", *patterns, *(("source", s) for s in quotas)]
    node = {n: i for i, n in enumerate(names)}
    arcs: list[list[int]] = []  # end, room, cost; each is followed by its reverse
    leaving: list[list[int]] = [[] for _ in names]

    def connect(a: int, b: int, room: int, cost: int) -> int:
        for start, arc in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            leaving[start].append(len(arcs))
            arcs.append(arc)
        return len(arcs) - 2

    supply = {}
    for pattern, (size, sources) in patterns.items():
        for n in range(1, most + 1):
            connect(0, node[pattern], size, n)
        for s in sources:
            supply[pattern, s] = connect(node[pattern], node["source", s], most * size, 0)
    for s, quota in quotas.items():
        connect(node["source", s], 1, round(quota), 0)

    while True:
        cost, via, queue = {0: 0}, {}, deque([0])
        while queue:
            at = queue.popleft()
            for k in leaving[at]:
                end, room, price = arcs[k]
                if room and cost[at] + price < cost.get(end, float("inf")):
                    cost[end], via[end] = cost[at] + price, k
                    queue.append(end)
        if 1 not in cost:
            return {k: arcs[arc + 1][1] for k, arc in supply.items()}
        path, at = [], 1
        while at:
            path.append(via[at])
            at = arcs[via[at] ^ 1][0]
        room = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= room
            arcs[k ^ 1][1] += room


@dataclass
class Cell:
    """Documents of one pattern that serve one source: all get ``copies``, those drawn below ``low``
    one more; ``single`` has the draws of documents placed one by one, with their copies."""

    pattern: str
    source: object
    upper: float
    wanted: int = 0
    copies: int = 0
    low: int = 0
    bits: int = DRAW_BITS
    single: dict[int, int] = field(default_factory=dict)


def pattern_of(sources: Column) -> Column:
    """The membership of a document as text; a missing list is the same as no source."""
    return F.coalesce(F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"}), F.lit("[]"))


def _draw(key: Column, seed: int, salt: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed} {salt}"), key), 64 - DRAW_BITS)


def _fill(rows: list[tuple[int, int]], wanted: int, most: int) -> tuple[int, ...]:
    """Go through (draw, size) in order and take what still fits, up to ``most`` times if the rest is too large.

    At last one more is taken if that comes nearer.
    """
    chosen, left, rows = [], wanted, sorted(rows)
    for _ in range(most):
        taken = [(draw, size) for draw, size in rows if 0 < size <= left and (left := left - size) >= 0]
        chosen.extend(draw for draw, _ in taken)
        if not taken:
            break
    size, draw = min(((size, draw) for draw, size in rows if size and chosen.count(draw) < most), default=(0, 0))
    return (*chosen, draw) if size and size - left < left else tuple(chosen)


def _place_long(rows: list[tuple[int, int]], wanted: int, others: int, most: int) -> set[int]:
    """The draws of the long documents that are taken once more.

    They supply about their share of what is wanted, so that the ``others``, of
    that total size, can supply the rest. If those can't, even ``most`` times
    each, one more long document is taken where that comes nearer.
    """
    share = wanted * (long := sum(size for _, size in rows)) / (long + others)
    chosen, taken = set(), 0
    for draw, size in sorted(rows):
        if taken < share and taken + size <= wanted:
            chosen.add(draw)
            taken += size
    size, draw = min(((size, draw) for draw, size in rows if draw not in chosen), default=(0, 0))
    if size and taken + size - wanted < wanted - taken - most * others:
        chosen.add(draw)
    return chosen


class Mix:
    """How often each document is taken.

    ``items`` has the key, the size in words and the array of sources of every
    document, and should be a stored table, as it is read a few times. Sources,
    and with them the patterns, are a matter of configuration and few; there
    may be any number of documents, and one source may hold most of them.
    Documents without words or sources are never taken more than others of
    their pattern. Rows that share a key are taken equally often.
    """

    def __init__(self, items: DataFrame, key: str, size: str, sources: str, targets: dict, most: int = 3,
                 seed: int = 0):
        self.key, self.seed, self.targets = key, seed, targets
        self.spark = items.sparkSession
        items = items.select(F.col(key), F.col(size).alias("size"), pattern_of(F.col(sources)).alias("pattern"),
                             F.col(sources).alias("sources"))
        found = items.groupBy("pattern").agg(F.sum("size").alias("size"), F.first("sources").alias("sources")).collect()
        flows = route({r["pattern"]: (r["size"] or 0, list(dict.fromkeys(r["sources"] or []))) for r in found},
                      targets, most)
        self.cells: list[Cell] = []
        for r in found:
            own = [(s, n) for (p, s), n in flows.items() if p == r["pattern"]]
            total, upto = sum(n for _, n in own), 0
            for s, n in own:
                upto += n
                self.cells.append(Cell(r["pattern"], s, upto / total if total else 1.0, n))
        self._choose(items, most)

    def _cells(self, docs: DataFrame, pattern: Column) -> DataFrame:
        """Add the struct ``cell`` to rows; those of no cell get null. ``single_times`` is set for those placed one by one."""
        rows = [(i, c.pattern, c.upper, c.copies, c.low, c.bits) for i, c in enumerate(self.cells)]
        table = self.spark.createDataFrame(rows, "i int, cell_pattern string, upper double, copies int, low long, bits int")
        table = table.groupBy("cell_pattern").agg(F.sort_array(F.collect_list(
            F.struct("upper", "i", "copies", "low", "bits"))).alias("cells"))
        single = self.spark.createDataFrame([(i, draw, n) for i, c in enumerate(self.cells) for draw, n in c.single.items()],
                                            "single_cell int, single_draw long, single_times int")
        side = _draw(docs[self.key], self.seed, "source") / F.lit(float(1 << DRAW_BITS))
        # A few rows for each pattern, and at most 2 * TAIL_ROWS documents for each cell.
        return (docs.withColumns({"cell_side": side, "cell_draw": _draw(docs[self.key], self.seed, "copy")})
                .join(F.broadcast(table), pattern == F.col("cell_pattern"), "left")
                .withColumn("cell", F.expr("filter(cells, c -> cell_side < c.upper)[0]"))
                .drop("cells", "cell_side", "cell_pattern")
                .join(F.broadcast(single), (F.col("cell.i") == F.col("single_cell")) & (F.col("cell_draw") == F.col("single_draw")), "left")
                .drop("single_cell", "single_draw"))

    def _choose(self, items: DataFrame, most: int) -> None:
        """Find the draw up to which each cell's documents get a further copy."""
        sums = {r["i"]: r for r in self._cells(items, items["pattern"]).groupBy("cell.i").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).collect() if r["i"] is not None}
        counts, sizes = {}, {}
        for i, cell in enumerate(self.cells):
            size = sums[i]["size"] if i in sums else 0
            cell.copies = min(most, cell.wanted // size) if size else 0
            cell.wanted = cell.wanted - cell.copies * size if cell.copies < most else 0
            if cell.wanted:
                counts[i], sizes[i] = sums[i]["n"], size
        self._choose_long(items, {i: sizes[i] for i, n in counts.items() if n > TAIL_ROWS}, most)
        while large := {i for i, n in counts.items() if n > TAIL_ROWS and self.cells[i].bits}:
            spread = self._within(items, large)
            bins: dict[int, list] = {i: [] for i in large}
            number = F.expr(f"shiftright(cell_draw - cell.low, greatest(cell.bits - {SPLIT_BITS}, 0))")
            # At most 2 ** SPLIT_BITS sums for each cell.
            for r in spread.groupBy("cell.i", number.alias("bin")).agg(
                    F.sum("size").alias("size"), F.count("*").alias("n")).collect():
                bins[r["i"]].append((r["bin"], r["size"], r["n"]))
            for i in large:
                cell = self.cells[i]
                bits, k, n = max(cell.bits - SPLIT_BITS, 0), 0, 0
                for k, size, n in sorted(bins[i]):
                    if size > cell.wanted:
                        break
                    cell.wanted -= size
                cell.low, cell.bits, counts[i] = cell.low + (k << bits), bits, n
        tails: dict[int, list] = {i: [] for i in counts}
        if tails:
            # At most TAIL_ROWS for each cell, or rows that share one key.
            rows = self._within(items, set(tails)).groupBy("cell.i", "cell_draw").agg(F.sum("size").alias("size"))
            for r in rows.collect():
                tails[r["i"]].append((r["cell_draw"], r["size"]))
        for i, rows in tails.items():
            cell = self.cells[i]
            for draw, n in Counter(_fill(rows, cell.wanted, most - cell.copies)).items():
                cell.single[draw] = cell.copies + n

    def _choose_long(self, items: DataFrame, sizes: dict[int, int], most: int) -> None:
        """Place the documents that hold over 1 / TAIL_ROWS of their cell's words; the others supply what is left."""
        if not sizes:
            return
        docs = self._within(items, set(sizes))
        least = F.create_map(*(F.lit(x) for i, size in sizes.items() for x in (i, size / TAIL_ROWS)))
        # Fewer than TAIL_ROWS for each cell.
        for r in docs.where(F.col("size") > least[F.col("cell.i")]).select("cell.i", "cell_draw").distinct().collect():
            self.cells[r["i"]].single[r["cell_draw"]] = self.cells[r["i"]].copies
        if not any(self.cells[i].single for i in sizes):
            return
        long: dict[int, list] = {i: [] for i in sizes}
        # Rows that share a long document's key are taken with it.
        for r in self._cells(items, items["pattern"]).where("single_times is not null").groupBy("cell.i", "cell_draw").agg(
                F.sum("size").alias("size")).collect():
            long[r["i"]].append((r["cell_draw"], r["size"]))
        for i, rows in long.items():
            cell, others = self.cells[i], sizes[i] - sum(size for _, size in rows)
            for draw in _place_long(rows, cell.wanted, others, most - cell.copies):
                cell.single[draw] += 1
                cell.wanted -= dict(rows)[draw]
            cell.wanted = max(cell.wanted, 0)
            more = min(most - cell.copies, cell.wanted // others) if others else 0
            cell.copies += more
            cell.wanted = cell.wanted - more * others if cell.copies < most else 0

    def _within(self, items: DataFrame, cells: set[int]) -> DataFrame:
        """Documents of these cells, not yet placed, whose draws lie in the range still open."""
        docs = self._cells(items, items["pattern"])
        return docs.where(F.col("cell.i").isin(*cells) & (F.col("cell_draw") >= F.col("cell.low")) & F.col("single_times").isNull()
                          & (F.expr("shiftright(cell_draw - cell.low, cell.bits)") == 0))

    def apply(self, docs: DataFrame, sources: Column, copies: str) -> DataFrame:
        """Add to each document how often it is taken, as the column ``copies``."""
        columns = [docs[c] for c in docs.columns]
        own = docs.select(docs[self.key], F.struct(*columns).alias("cell_doc"), pattern_of(sources).alias("own_pattern"))
        placed = self._cells(own, own["own_pattern"])
        taken = F.coalesce("single_times", F.col("cell.copies") + (F.col("cell_draw") < F.col("cell.low")).cast("int"), F.lit(0))
        return placed.select(*[F.col("cell_doc")[c].alias(c) for c in docs.columns], taken.alias(copies))
