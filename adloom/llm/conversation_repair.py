"""Cheapest repair of damaged conversations, found by lightest derivation.

A repaired conversation is empty or has an optional system turn and then
pairs of user and assistant turns. ``(row, state)`` is an item: the rows from
``row`` on, repaired so that they continue ``state``. Keeping, reroling or
deleting a row and inserting an empty turn derive one item from another at a
cost. Items wait in an agenda ordered by cost, rows covered and audit (the
initials of the edits); every deduction gives a later place in that order, so
an item is final when it is taken out, and the search ends at its goal.

Conversations longer than a block are repaired block by block. What a block
costs between any two states is an item of its own, and those of consecutive
blocks combine, so a very long conversation needs no more memory than a block
and its audit.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.session import send_package

ROWS_PER_BLOCK = 5000
SPACES = " \t\n\x0b\x0c\r"
KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"

#: States of a conversation: nothing yet, a system turn, a question, an answer.
START, SYSTEM, ASKED, ANSWERED = range(4)
COMPLETE = (START, ANSWERED)
#: For each state reached: the states it can follow and the initial of the turn between.
ORIGINS = {START: [], SYSTEM: [(START, "s")], ASKED: [(START, "u"), (SYSTEM, "u"), (ANSWERED, "u")],
           ANSWERED: [(ASKED, "a")]}
ROLES = {"u": "user", "a": "assistant"}

SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def lightest_repairs(rows: list[tuple[str, bool, bool]], ends: tuple[int, ...],
                     starts: tuple[int, ...]) -> dict[int, tuple[int, str, list[str]]]:
    """Cost, audit and new roles (``""``: as it was) of the best repair from each of ``starts`` to one of ``ends``.

    A row is (initial of its role, whether it must go, whether it is cut short).
    """
    n = len(rows)
    final: dict[int, tuple] = {}
    agenda = [(0, 0, "", 4 * n + end, -1, "") for end in ends]
    wanted = set(starts)
    while agenda and wanted:
        cost, covered, edit, item, then, role = heapq.heappop(agenda)
        if item in final:
            continue
        final[item] = (cost, edit, then, role)
        row, state = divmod(item, 4)
        if not row:
            wanted.discard(state)
        for before, initial in ORIGINS[state]:
            if initial in ROLES:
                heapq.heappush(agenda, (cost + 2, covered, INSERT, 4 * row + before, item, ROLES[initial]))
        if row:
            was, must_go, cut_short = rows[row - 1]
            heapq.heappush(agenda, (cost + 3, covered + 1, DELETE, item - 4, item, ""))
            for before, initial in [] if must_go else ORIGINS[state]:
                if initial == was:
                    heapq.heappush(agenda, (cost + cut_short, covered + 1, KEEP, item - 4 - state + before, item, ""))
                elif initial in ROLES:
                    heapq.heappush(agenda, (cost + 2 + cut_short, covered + 1, REROLE, item - 4 - state + before, item,
                                            ROLES[initial]))
    found = {}
    for start in starts:
        if start in final:
            item, audit, roles = start, [], []
            while final[item][2] >= 0:
                _, edit, item, role = final[item]
                audit.append(edit)
                roles.append(role)
            found[start] = (final[start][0], "".join(audit), roles)
    return found


class _Repair:
    """One conversation, fed with its rows in order."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = self.before = None
        self.turns = 0
        self.kinds, self.lines = [], []
        #: For each state reached so far: cost, audit and hash of the repaired lines.
        self.reached = {START: (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if len(self.kinds) == ROWS_PER_BLOCK:
            self._close_block((START, SYSTEM, ASKED, ANSWERED))
        if turn is not None:
            self.turns += turn != self.last
            self.first, self.last = turn if self.first is None else self.first, turn
        body = text.rstrip(SPACES)
        fault = "blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.kinds.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
        self.lines.append((role, text))

    def _close_block(self, ends: tuple[int, ...]) -> None:
        """Extend the best repair of each state over the collected rows."""
        best = {}
        for end in ends:
            for start, (cost, audit, roles) in lightest_repairs(self.kinds, (end,), tuple(self.reached)).items():
                so_far = self.reached[start]
                found = (so_far[0] + cost, so_far[1] + audit)
                if end not in best or found < best[end][:2]:
                    best[end] = (*found, start, audit, roles)
        self.reached = {end: (cost, audit, self._hashed(self.reached[start], edits, roles))
                        for end, (cost, audit, start, edits, roles) in best.items()}
        self.kinds, self.lines = [], []

    def _hashed(self, so_far: tuple, edits: str, roles: list[str]):
        digest, rows, out = so_far[2].copy(), iter(self.lines), []
        for edit, new_role in zip(edits, roles):
            role, text = ("", "") if edit == INSERT else next(rows)
            if edit != DELETE:
                out.append(f"{new_role or role}:{text}")
        if out:
            kept_before = len(so_far[1]) > so_far[1].count(DELETE)
            digest.update((("\n" if kept_before else "") + "\n".join(out)).encode())
        return digest

    def summary(self) -> tuple:
        self._close_block(COMPLETE)
        cost, audit, digest = min(self.reached.values(), key=lambda found: found[:2])
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.counts.values(), cost, audit, digest.hexdigest())


def _in_order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.col("role"), F.col("text")]


def _clean(turns: DataFrame) -> DataFrame:
    return turns.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn",
                            "coalesce(cast(role as string), ' ') role", "coalesce(cast(text as string), ' ') text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Rows are taken by ``turn``, nulls first, then by role and text. A row is
    ``blank``, or else ``duplicate`` (role and text stood earlier), or else
    ``truncated`` (it doesn't end in ``. ! ?``); blank and duplicate rows must
    go. Deleting costs 3, a new role or an inserted empty turn 2, a truncated
    row that stays 1. Of equally cheap repairs the one whose ``audit`` sorts
    first is taken. ``repaired_sha256`` is that of the repaired ``role:text``
    lines. A null role or text counts as one space, a null ``conv_id`` is a
    conversation of its own; an empty table gives no rows; other columns are
    ignored.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SUMMARY.split(", ")]
        current, found = None, []

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                name: pa.array(column, pa.string() if name in ("audit", "repaired_sha256") else pa.int64())
                for name, column in zip(names, zip(*found))})

        for batch in batches:
            for conv_id, turn, role, text, repeated in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or conv_id != current.conv_id:
                    if current:
                        found.append(current.summary())
                    current = _Repair(conv_id)
                current.add(turn, role, text, repeated)
            if found:
                yield written()
                found = []
        if current:
            found.append(current.summary())
            yield written()

    send_package(turns.sparkSession)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return _clean(turns).repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1) \
        .sortWithinPartitions("conv_id", *_in_order(), "repeated").mapInArrow(repair, SUMMARY)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``place``, ``role``, ``text``, ``edit``) that the audits of ``repairs`` lead to."""
    rows = _clean(turns).withColumn("row", F.row_number().over(Window.partitionBy("conv_id").orderBy(*_in_order())))
    by_step = Window.partitionBy("conv_id").orderBy("step")
    edits = repairs.selectExpr("conv_id", "posexplode(split(audit, '')) (step, edit)").where("edit != ''") \
        .withColumn("row", F.sum(F.when(F.col("edit") != INSERT, 1).otherwise(0)).over(by_step)) \
        .withColumn("row", F.when(F.col("edit") != INSERT, F.col("row")))
    kept = edits.where(F.col("edit") != DELETE).join(
        rows.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")) & (edits["row"] == rows["row"]), "left")
    placed = kept.withColumn("place", F.row_number().over(by_step)) \
        .withColumn("opening", F.first(F.when((F.col("edit") == KEEP) & F.col("role").startswith("s"), 1)
                                       .otherwise(0)).over(by_step))
    due = F.when((F.col("place") - F.col("opening")) % 2 == 1, "user").otherwise("assistant")
    return placed.select("conv_id", "place", F.when(F.col("edit") == KEEP, F.col("role")).otherwise(due).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"), "edit")
