"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

A sound conversation may begin with a system turn and then alternates between
user and assistant, ending with the assistant, or is empty.  Turns can be kept, deleted or
given another role, and empty turns inserted; each edit has a cost, and the
cheapest edits are taken.

A row counts to the search only by its role's initial and its fault.  Equal
neighbours form a run.  What a row costs between any two states of the
conversation is a small matrix; a run's matrix is a power of it in min-plus
algebra, put together from powers of two that are computed once.  From the costs after each
run, the edits of its rows follow one by one.

Rows stream through the tasks in the order of their conversation.  A task holds
the runs and the edits of one conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\x0b\f\r"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES, USER, ASSISTANT = 4, 2, 3
#: Role initials that may follow a state, with the state that they lead to.
NEXT: tuple[dict[str, int], ...] = ({"s": 1, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The turn that can be inserted or made in each state: role and new state.
MADE = tuple(("assistant", ASSISTANT) if "a" in n else ("user", USER) for n in NEXT)

SUMMARY = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, role string, text string, edit string"

Symbol = tuple[str, str | None]


def _after_inserting(values: np.ndarray) -> np.ndarray:
    """Least cost from each state if empty turns may be inserted first; the last axis may hold several columns."""
    best = values.copy()
    for _ in range(STATES):
        for state, (_, to) in enumerate(MADE):
            best[state] = np.minimum(best[state], INSERT + best[to])
    return best


#: Costs from each state when no rows are left: only the empty and the answered conversation may end.
END = _after_inserting(np.array([0.0, np.inf, np.inf, 0.0]))


def _row_edits(symbol: Symbol, state: int) -> list[tuple[str, float, int]]:
    """The edits of a row in a state, by initial: cost and new state."""
    initial, fault = symbol
    edits = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        more = UNFINISHED if fault == TRUNCATED else 0
        if initial in NEXT[state]:
            edits.append(("K", KEEP + more, NEXT[state][initial]))
        edits.append(("R", REROLE + more, MADE[state][1]))
    return edits


@lru_cache(maxsize=4096)
def _power(symbol: Symbol, exponent: int) -> np.ndarray:
    """Least costs between states over ``2 ** exponent`` equal rows."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return (half[:, :, None] + half[None, :, :]).min(1)
    costs = np.full((STATES, STATES), np.inf)
    for state in range(STATES):
        for _, cost, to in _row_edits(symbol, state):
            costs[state, to] = min(costs[state, to], cost)
    return _after_inserting(costs)


def _before(symbol: Symbol, count: int, after: np.ndarray) -> np.ndarray:
    """Least costs from each state before a run, given those after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = (_power(symbol, exponent) + after).min(1)
    return after


def _unroll(symbol: Symbol, count: int, after: np.ndarray, state: int, audit: list[str]) -> int:
    """Append the edits of a run that starts in a state, and return the state after it.

    Of equally cheap edits the first by alphabet is taken, which makes the whole audit the first.
    """
    if count > 1:
        last = 1 << (count - 1).bit_length() - 1
        state = _unroll(symbol, count - last, _before(symbol, last, after), state, audit)
        return _unroll(symbol, last, after, state, audit)
    before = _before(symbol, 1, after)
    while True:
        edits = [(initial, cost + after[to], to) for initial, cost, to in _row_edits(symbol, state)]
        edits.append(("I", INSERT + before[MADE[state][1]], MADE[state][1]))
        initial, _, state = min(e for e in edits if e[1] == before[state])
        audit.append(initial)
        if initial != "I":
            return state


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """Cost and initials (Keep, Rerole, Delete, Insert) of the cheapest edits that make a conversation sound.

    ``runs`` are symbols (role initial, fault or None) with how frequently they repeat.
    """
    values = [END]
    for symbol, count in reversed(runs):
        values.append(_before(symbol, count, values[-1]))
    cost, state, audit = int(values.pop()[0]), 0, []
    for symbol, count in runs:
        state = _unroll(symbol, count, values.pop(), state, audit)
    while state not in (0, ASSISTANT):
        audit.append("I")
        state = MADE[state][1]
    return cost, "".join(audit)


@dataclass
class _Findings:
    """What the rows of one conversation add up to, as they pass by."""

    conv_id: int | None
    runs: list[tuple[Symbol, int]] = field(default_factory=list)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0))
    illegal: int = 0
    turns: int = 0
    first: int | None = None
    last: int | None = None

    def add(self, turn: int | None, initial: str, fault: str | None, count: int) -> None:
        """Take equal neighbours; of several without another fault, all but the first are duplicates."""
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.runs and self.runs[-1][0][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.illegal += count - 1
        if fault in (None, TRUNCATED) and count > 1:
            parts = [(fault, 1), (DUPLICATE, count - 1)]
        else:
            parts = [(fault, count)]
        for name, n in parts:
            if name:
                self.faults[name] += n
            symbol = (initial, name)
            if self.runs and self.runs[-1][0] == symbol:
                n += self.runs.pop()[1]
            self.runs.append((symbol, n))

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, *cheapest_edits(self.runs))


def _in_order(rows: DataFrame, *before: str) -> DataFrame:
    """Each conversation's rows together and in order: by turn, nulls first, then role, then digest of the text."""
    keys = ("conv_id", *before, "turn", "role", "digest")
    return rows.repartition("conv_id").sortWithinPartitions(*keys)


def _read(turns: DataFrame) -> DataFrame:
    """The columns that count; null roles and texts are read as one space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


def _own_fault(text: Column) -> Column:
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED)


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults and the cheapest repair.

    ``gaps`` counts turn numbers missing between the first and the last;
    ``blank``, ``duplicate`` (role and text of an earlier row) and ``truncated`` (no
    end mark) count rows by their first fault; ``illegal`` counts neighbours
    whose roles can't follow each other.  ``cost`` and ``audit`` are those of
    ``cheapest_edits``.  ``turns`` has ``conv_id``, ``turn``, ``role`` and
    ``text``; null ids form one conversation.

    Equal rows are counted before they are shuffled, and texts travel as digests.
    """
    keys = ("conv_id", "turn", "role", "digest")
    counted = _read(turns).select(*keys, _own_fault(F.col("text")).alias("own")).groupBy(*keys, "own").agg(F.count(F.lit(1)).alias("n"))
    order = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    repeated = (
        counted.groupBy("conv_id", "role", "digest").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_turns")).where("_turns > 1")
    ).withColumnsRenamed({"conv_id": "_id", "role": "_role", "digest": "_digest"})
    same = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = F.coalesce(order > F.col("_first"), F.lit(False))
    fault = F.when(F.col("own") == BLANK, BLANK).when(later, DUPLICATE).otherwise(F.col("own"))
    found = counted.join(repeated, same, "left").select(*keys, fault.alias("fault"), "n")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Findings | None = None
        for batch in batches:
            done = []
            for conv_id, turn, role, fault, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Findings(conv_id)
                now.add(turn, role[:1], fault, n)
            yield _batch(done, SUMMARY_TYPES)
        if now:
            yield _batch([now.row()], SUMMARY_TYPES)

    return _in_order(found).select("conv_id", "turn", "role", "fault", "n").mapInArrow(summarize, SUMMARY)


def _types(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])


SUMMARY_TYPES, REPAIRED_TYPES = _types(SUMMARY), _types(REPAIRED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


class _Editor:
    """Applies one conversation's audit to its rows, one after the other."""

    def __init__(self, conv_id: int | None, audit: str) -> None:
        self.conv_id, self.audit = conv_id, audit
        self.at = self.place = self.state = 0

    def _put(self, role: str, text: str, edit: str, state: int) -> tuple:
        self.place, self.state = self.place + 1, state
        return self.conv_id, self.place - 1, role, text, edit

    def inserted(self) -> Iterator[tuple]:
        """The turns inserted before the next row."""
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            role, state = MADE[self.state]
            yield self._put(role, "", "insert", state)

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        """The next row, unless it is deleted, after what is inserted before it."""
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit == "K":
            yield self._put(role, text, "keep", NEXT[self.state][role[:1]])
        elif edit == "R":
            role, state = MADE[self.state]
            yield self._put(role, text, "rerole", state)


def repair(turns: DataFrame, faults: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role``, ``text`` and ``edit`` (keep, rerole or insert).

    ``faults`` is what ``find_faults`` gives for the same ``turns``.  The rows
    of a conversation come out of one task, in order.
    """
    rows = _read(turns).withColumn("is_turn", F.lit(True))
    none = {c: F.lit(None).cast(rows.schema[c].dataType) for c in ("turn", "role", "digest")}
    audits = faults.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn")).withColumns(none)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Editor | None = None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if is_turn:
                    done += now.edited(role, text)
                else:
                    done += now.inserted() if now else ()
                    now = _Editor(conv_id, text)
            yield _batch(done, REPAIRED_TYPES)
        if now:
            yield _batch([*now.inserted()], REPAIRED_TYPES)

    ordered = _in_order(rows.unionByName(audits), "is_turn")
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(edit, REPAIRED)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's lines ``role:text``, joined by newlines.

    ``repaired`` comes straight from ``repair``, whose rows are in order.  A text
    is hashed as it passes, so the longest conversation needs no more memory than the shortest.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not place:
                    done += [(now[0], now[1].hexdigest())] if now else []
                    now = conv_id, hashlib.sha256()
                now[1].update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield _batch(done, schema)
        if now:
            yield _batch([(now[0], now[1].hexdigest())], schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
