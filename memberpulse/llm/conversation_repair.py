"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation has an optional system turn and then user and assistant in
turn, ending with the assistant, or no turns at all. Turns may be kept (no
cost), given the role user or assistant (3), deleted (4) or inserted without text
(3). Blank and repeated turns have to go; a turn that breaks off costs 3 unless it goes.

The ways to edit a conversation form a lattice: how many turns are done, and the
role written last. It is searched from both ends at once. When no cheaper way
can be left, every place where both searches met at that cost is known, and the
way whose edits' initials read least is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from memberpulse.llm.common import NO_ID, checkpointed, outer_id, record_batch

#: Which role may follow which, by initials; a conversation begins with the empty one.
FOLLOWS = [("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")]
ENDS = ("", "a")
ROLES = {"s": "system", "u": "user", "a": "assistant"}

_SPACE = r"\x20\x09-\x0D"
_EDITS = pa.schema([("conv", pa.int64()), ("position", pa.int64()), *((x, pa.string()) for x in ("role", "was", "digest")),
                    *((x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])


class Way:
    """Edits from one end of the lattice to a node, as a chain that shares what it can."""

    __slots__ = ("cost", "edit", "rest", "length")

    def __init__(self, cost: int, edit: str = "", rest: Way | None = None):
        self.cost, self.edit, self.rest = cost, edit, rest
        self.length = rest.length + 1 if rest else 0

    def edits(self) -> Iterator[str]:
        """Initials of the edits, the last added one first."""
        way = self
        while way.rest:
            yield way.edit
            way = way.rest


def _reads_less_forward(a: Way, b: Way) -> bool:
    """Compare two ways from the beginning, whose last edits come first in the chain."""
    less = a.length < b.length
    while a.length > b.length:
        a = a.rest
    while b.length > a.length:
        b = b.rest
    while a is not b:  # the first difference is the last one met on the way back
        if a.edit != b.edit:
            less = a.edit < b.edit
        a, b = a.rest, b.rest
    return less


def _reads_less_backward(a: Way, b: Way) -> bool:
    while a.rest and b.rest and a is not b:
        if a.edit != b.edit:
            return a.edit < b.edit
        a, b = a.rest, b.rest
    return a.length < b.length


def _moves(turns: list[tuple[str, bool, bool]], at: int, role: str, step: int) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """Edits that lead from a node onwards (`step` 1) or into it (-1), with cost and the other node."""
    turn = at if step > 0 else at - 1
    inside = 0 <= turn < len(turns)
    if inside:
        initial, must_go, truncated = turns[turn]
        yield "D", 4, (at + step, role)
    for pair in FOLLOWS:
        here, there = pair[::step]
        if here != role:
            continue
        written = pair[1]
        if written != "s":
            yield "I", 3, (at, there)
        if inside and not must_go and (initial == written or written != "s"):
            yield ("K", 3 * truncated, (at + step, there)) if initial == written else ("R", 3 + 3 * truncated, (at + step, there))


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the edits for turns given as `(role initial, has to go, breaks off)`.

    Dijkstra's search runs from the beginning and from the end. Edits without
    cost always move on by a turn, so nodes of equal cost are settled in that order.
    """
    size = len(turns)
    ways = [{(0, ""): Way(0)}, {(size, role): Way(0) for role in ENDS}]
    heaps = [[(0, 0, (0, ""))], [(0, 0, (size, role)) for role in ENDS]]
    settled: list[set] = [set(), set()]
    less = [_reads_less_forward, _reads_less_backward]
    best: tuple[int, str] | None = None

    def meet(one: Way, edit: str, price: int, other: Way, side: int) -> None:
        nonlocal best
        cost = one.cost + price + other.cost
        if best is None or cost <= best[0]:
            before, after = (one, other) if side == 0 else (other, one)
            audit = "".join(before.edits())[::-1] + edit + "".join(after.edits())
            best = min(best or (cost, audit), (cost, audit))

    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, _, node = heapq.heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        way = ways[side][node]
        if node in settled[1 - side]:
            meet(way, "", 0, ways[1 - side][node], side)
        for edit, price, onward in _moves(turns, *node, 1 - 2 * side):
            if onward in settled[1 - side]:
                meet(way, edit, price, ways[1 - side][onward], side)
            known, new = ways[side].get(onward), Way(cost + price, edit, way)
            if known is None or new.cost < known.cost or (new.cost == known.cost and onward not in settled[side]
                                                          and less[side](new, known)):
                ways[side][onward] = new
                done = onward[0] if side == 0 else size - onward[0]
                heapq.heappush(heaps[side], (new.cost, done, onward))
    return best


def apply_edits(turns: list[tuple[str, bool, bool]], audit: str) -> Iterator[tuple[str, int | None]]:
    """Role initial of each turn after the edits, with the number of the turn it was (none: inserted)."""
    last, at = "", 0
    for edit in audit:
        if edit in "KRI":
            last = turns[at][0] if edit == "K" else "a" if last == "u" else "u"
            yield last, None if edit == "I" else at
        at += edit != "I"


def _repair(batches) -> Iterator:
    def rows():
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    made = []
    for conv, some in groupby(rows(), lambda row: row[0]):
        turns, sources, counts, numbers = [], [], {"blank": 0, "duplicate": 0, "truncated": 0}, []
        illegal, before, distinct = 0, None, 0
        for _, number, role, digest, fault, _ in some:
            if fault:
                counts[fault] += 1
            turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
            sources.append((role, digest))
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if number is not None and (not numbers or number != numbers[1]):
                numbers, distinct = [numbers[0] if numbers else number, number], distinct + 1
        cost, audit = cheapest_edits(turns)
        gaps = numbers[1] - numbers[0] + 1 - distinct if numbers else 0
        made.append((conv, None, None, None, None, gaps, *counts.values(), illegal, cost, audit))
        for i, (initial, at) in enumerate(apply_edits(turns, audit)):
            was, digest = sources[at] if at is not None else (None, None)
            role = was if was is not None and was[:1] == initial else ROLES[initial]
            made.append((conv, i, role, was, digest, *[None] * 7))
            if len(made) >= 10_000:
                yield record_batch(made, _EDITS)
                made = []
    if made:
        yield record_batch(made, _EDITS)


def _fault(text: Column) -> Column:
    """What is wrong with a text by itself."""
    solid = F.regexp_replace(text, f"[{_SPACE}]+$", "")
    return (F.when(solid == "", "blank")
            .when(~F.substring(solid, -1, 1).isin(".", "!", "?"), "truncated"))


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of `conv_id, turn, role, text`, and its turns after repair.

    The report has `gaps` in the turn numbers, turns by their first fault (`blank`,
    `duplicate`: role and text were there before, `truncated`: no sentence ends
    there), `illegal` neighbours, and `cost` and `audit` of the edits. Repaired turns are
    `conv_id, position, role, text`.

    Turns go by number, missing ones first, then by role and text digest. A missing
    role or text is empty. A missing `conv_id` is one conversation; an empty table has none.
    Texts stay out of the search: it sees a turn's role, faults and digest.
    """
    turns = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("was"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    facts = turns.select("conv", "turn", "was", "digest", _fault(F.col("text")).alias("fault"))
    copies = Window.partitionBy("conv", "was", "digest").orderBy(F.col("turn").asc_nulls_first())
    fault = F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    ordered = (facts.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault).repartition("conv")
               .sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "was", "digest", "copy"))
    edits = checkpointed(ordered.mapInArrow(_repair, from_arrow_schema(_EDITS)))
    report = edits.where("position IS NULL").select(
        outer_id("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    texts = turns.groupBy("conv", "was", "digest").agg(F.first("text").alias("text"))
    repaired = (edits.where("position IS NOT NULL").join(texts, ["conv", "was", "digest"], "left")
                .select(outer_id("conv").alias("conv_id"), "position", "role", F.coalesce("text", F.lit("")).alias("text")))
    return report, repaired
