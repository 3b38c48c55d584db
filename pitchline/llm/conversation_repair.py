"""Repair the turn structure of conversations at the least cost.

A conversation is a sentence over roles: at most one system turn, then user and assistant in turns. A generalised
LR parser reads the turns and may keep, rerole or delete each one and insert empty ones. Its stacks share their
history as a graph, and stacks with equal tops merge into the cheapest, so the work per turn is fixed. A long
conversation is read in stretches by several tasks, each from every possible top, and the stretches are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.repeated_lines import WHITE_SPACE
from pitchline.llm.tables import written

#: Tops of the parser's stack: nothing read, a system turn, a user turn, an assistant turn. Initials lead from one to the next.
GOTO = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
STRETCH = 5000


class Costs(NamedTuple):
    """What an edit costs; ``truncated`` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def find_faults(turns: DataFrame) -> DataFrame:
    """Put the turns in order and name the first fault of each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by ``turn`` (nulls
    first), those of one number by role and text. ``place`` ascends within each conversation; ``fault`` is ``blank``, ``duplicate`` (role and
    text seen earlier in the conversation), ``truncated`` (the last character is no sentence end) or null. Null roles and texts count as one space.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = written(filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    said = ["conv_id", F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", "role", F.lit(1)).alias("h2")]
    first = placed.groupBy(*said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    core = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (
        F.when(core == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.right(core, F.lit(1)).isin(*".!?"), "truncated")
    )
    return placed.join(first, "place", "left").select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


class Repairs(NamedTuple):
    """``conversations``: ``conv_id``, ``cost``, ``audit`` and ``illegal``; ``turns``: what the repaired conversations hold, in order of ``place`` and ``step``."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(faults: DataFrame, costs: Costs = Costs(), stretch: int = STRETCH) -> Repairs:
    """Edit conversations so that the initials of their roles read ``(s?(ua)+)?``.

    ``faults`` comes from ``find_faults``. Blank and duplicate turns must go. ``audit`` has the initials of the edits (keep, rerole, delete,
    insert) in order, of equally cheap ones the least in ASCII order; ``illegal`` counts neighbours before the repair that may not follow
    each other. A conversation without turns has no row. At most ``stretch`` turns are read in one go.
    """
    seen = faults.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), F.coalesce("fault", F.lit("")).alias("fault"))
    part = F.shiftright("place", 33)
    stretches = seen.repartition(part).sortWithinPartitions("place").mapInArrow(_read_stretches(costs, stretch), _STRETCH)
    solved = written(stretches.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_join_stretches(costs), _SOLVED))
    edits = solved.filter("place is not null").select("place", "top", "after", "audit").mapInArrow(_edited_turns, "place long, step int, edit string, put string")
    texts = faults.select("place", "conv_id", "role", "text").join(edits, "place")
    insert = F.col("edit") == "I"
    turns = texts.select("conv_id", "place", "step", "edit", F.coalesce("put", "role").alias("role"), F.when(insert, "").otherwise(F.col("text")).alias("text"))
    return Repairs(solved.filter("place is null").select("conv_id", "cost", "audit", "illegal"), turns)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 (``sha256``, hexadecimal) of every conversation's ``role:text`` lines.

    A digest needs its text in one piece and in order, so each conversation streams through one task, one batch at a time.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _by_conversation(batches):
            sha, between = hashlib.sha256(), b""
            for _, role, text in rows:
                sha.update(between + f"{role}:{text}".encode())
                between = b"\n"
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([conv_id], pa.int64()), "sha256": [sha.hexdigest()]})

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")


_STRETCH = "conv_id long, place long, first string, last string, illegal long, ways array<struct<top: int, cost: long, audit: string, next: int>>"
_SOLVED = "conv_id long, place long, top int, after int, audit string, cost long, illegal long"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Group sorted rows by their first column without holding a group."""
    rows = _rows(batches)
    row = next(rows, None)

    def group(key) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == key:
            yield row
            row = next(rows, None)

    while row is not None:
        own = group(row[0])
        yield row[0], own
        for _ in own:
            pass


class _Stack(NamedTuple):
    """The best way to a top. ``rank`` orders the audits of all tops; ``below`` leads back through the shared history."""

    cost: int
    rank: int
    below: tuple | None


def _inserts(top: int, costs: Costs) -> Iterator[tuple[str, int, int]]:
    """Tops that insertions alone lead to: (audit, cost, top)."""
    ways, seen = [("", 0, top)], set()
    for audit, cost, at in ways:
        if at not in seen:
            seen.add(at)
            yield audit, cost, at
            ways += [(audit + "I", cost + costs.insert, then) for initial, then in GOTO[at].items() if initial in ROLES]


@lru_cache(maxsize=10_000)
def _moves(initial: str, fault: str, costs: Costs) -> list[tuple[int, int, str, int]]:
    """All that a turn allows: (top before, cost, audit, top after)."""
    found = []
    more = costs.truncated if fault == "truncated" else 0
    for top in GOTO:
        for audit, cost, at in _inserts(top, costs):
            found.append((top, cost + costs.delete, audit + "D", at))
            if fault in ("blank", "duplicate"):
                continue
            if initial in GOTO[at]:
                found.append((top, cost + more, audit + "K", GOTO[at][initial]))
            found += [(top, cost + more + costs.rerole, audit + "R", GOTO[at][i]) for i in ROLES if i in GOTO[at]]
    return found


def _shifted(stacks: dict[int, _Stack], moves: Iterable[tuple[int, int, str, int]]) -> dict[int, _Stack]:
    """Apply moves to all stacks and merge those with equal tops into the least (cost, audit).

    Audits of as many turns are never the beginning of each other, so their rank before the move decides first.
    """
    best: dict[int, tuple] = {}
    for top, cost, audit, then in moves:
        if top in stacks:
            stack = stacks[top]
            offer = (stack.cost + cost, stack.rank, audit, top)
            if then not in best or offer < best[then]:
                best[then] = offer
    ranks = {key: rank for rank, key in enumerate(sorted({offer[1:3] for offer in best.values()}))}
    return {then: _Stack(cost, ranks[rank, audit], (stacks[top].below, top, audit)) for then, (cost, rank, audit, top) in best.items()}


def _history(stack: _Stack) -> list[tuple[int, str]]:
    """(top before, audit) of every move that led to a stack, first to last."""
    found, below = [], stack.below
    while below:
        below, top, audit = below
        found.append((top, audit))
    return found[::-1]


def _read_stretches(costs: Costs, stretch: int):
    """Parse up to ``stretch`` turns of a conversation from every top."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []

        def finish() -> None:
            ways = [
                {"top": top, "cost": stack.cost, "audit": "".join(a for _, a in _history(stack)), "next": then}
                for top, stacks in begun.items() for then, stack in stacks.items()
            ]
            done.append({"conv_id": conv, "place": start, "first": first, "last": last, "illegal": illegal, "ways": ways})

        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()),
                            ("ways", pa.list_(pa.struct([("top", pa.int32()), ("cost", pa.int64()), ("audit", pa.string()), ("next", pa.int32())])))])
        conv, start, first, last, illegal, begun, place = None, None, "", "", 0, {}, None
        for conv_id, at, initial, fault in _rows(batches):
            if start is None or conv_id != conv or at != place + 1 or at - start == stretch:
                if start is not None:
                    finish()
                    if len(done) >= 1000:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done = []
                conv, start, first, illegal = conv_id, at, initial, 0
                begun = {top: {top: _Stack(0, 0, None)} for top in GOTO}
            elif last + initial not in _LEGAL:
                illegal += 1
            moves = _moves(initial, fault, costs)
            begun = {top: _shifted(stacks, moves) for top, stacks in begun.items()}
            last, place = initial, at
        if start is not None:
            finish()
            yield pa.RecordBatch.from_pylist(done, schema)

    return read


_LEGAL = ("su", "ua", "au")


def _join_stretches(costs: Costs):
    """Find the cheapest way through all stretches of each conversation; one row for each stretch and one for the whole."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("top", pa.int32()), ("after", pa.int32()), ("audit", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())])
        done = []
        for conv_id, stretches in _by_conversation(batches):
            stacks, places, illegal, last = {0: _Stack(0, 0, None)}, [], 0, None
            for _, place, first, end, own, ways in stretches:
                stacks = _shifted(stacks, [(w["top"], w["cost"], w["audit"], w["next"]) for w in ways])
                illegal += own + (last is not None and last + first not in _LEGAL)
                places.append(place)
                last = end
            ends = [(top, cost, audit, -1) for top in GOTO for audit, cost, at in _inserts(top, costs) if at in COMPLETE]
            whole = _shifted(stacks, ends)[-1]
            history = _history(whole)
            audits = [audit for _, audit in history]
            at_end = audits.pop()  # turns put in after the last one belong to it
            audits[-1] += at_end
            tops = [top for top, _ in history]
            done += [{"conv_id": conv_id, "place": p, "top": t, "after": a, "audit": x} for p, t, a, x in zip(places, tops, tops[1:], audits)]
            done.append({"conv_id": conv_id, "audit": "".join(audits), "cost": whole.cost, "illegal": illegal})
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    return join


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn audits into the turns that stay or are put in; ``put`` is their new role, null where it stays.

    User and assistant take turns, so the tops before and after a stretch tell the roles.
    """
    for batch in batches:
        found: dict[str, list] = {"place": [], "step": [], "edit": [], "put": []}
        for place, top, after, audit in _rows([batch]):
            stay = len(audit.rstrip("I")) - audit.count("D")
            role = "a" if top == 2 else "u"
            if top == 0 and after == (1 if stay == 1 else 2 + stay % 2):
                role = "s"
            last = place + len(audit) - audit.count("I") - 1
            for step, edit in enumerate(audit):
                if edit != "D":
                    for column, value in zip(found.values(), (min(place, last), step, edit, None if edit == "K" else ROLES[role])):
                        column.append(value)
                    role = "a" if role == "u" else "u"
                place += edit != "I"
        yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for (name, values), kind in zip(found.items(), (pa.int64(), pa.int32(), pa.string(), pa.string()))})
