"""Conversations put back into the order system, user, assistant, user, assistant, ... by the cheapest edits.

A turn can be kept, given the other role (cost 2) or deleted (3), and an empty turn can be inserted anywhere (2).
Blank and repeated turns must go; a truncated turn that stays costs 1. Among the cheapest edits, those whose initials
(D, I, K, R) come first in ASCII order are taken.

The costs of the rest of a conversation depend only on how many turns are left and on the role that is
due next, four numbers for each turn. They are computed from the last turn backwards, but only those at checkpoints,
about the square root of the number of turns apart, are kept. The walk forward, which picks the edits, computes the costs between two
checkpoints again. So a task streams through a conversation of any length, backwards and then
forwards, and holds about the square root of its turns at a time. A conversation is read by one task, since the
hash of its repaired text can only be taken in order; sorting is Spark's and spills to disk.

Rules: turns are ordered by ``turn``, nulls first, then by role and text. A null role or text counts as one
blank. Roles are known by their first letter; a role that begins with none of s, u and a can't be kept. Rows without a conversation
id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.batches import by_size

WHITE = " \t\n\x0b\f\r"
WHOLE, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# What the repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow, if it isn't a system turn.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
#: Costs when no turn is left: a system or user turn still needs its answers.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


def _kept(state: int, initial: str) -> int | None:
    """The state after a kept turn; None if the turn can't stand here."""
    if initial == "s" and state == START:
        return SYSTEM
    return NEXT[state] if initial == ("a" if NEXT[state] == ASSISTANT else "u") else None


@lru_cache(maxsize=100_000)
def before(rest: Costs, initial: str, fault: int) -> Costs:
    """The costs with one more turn in front of those that ``rest`` stands for."""
    base = []
    for state in range(4):
        options = [DELETE + rest[state]]
        if fault in (WHOLE, TRUNCATED):
            cut, after = CUT_OFF * (fault == TRUNCATED), _kept(state, initial)
            options += [REROLE + cut + rest[NEXT[state]], NEVER if after is None else cut + rest[after]]
        base.append(min(options))
    return tuple(min(base[s], INSERT + base[NEXT[s]], 2 * INSERT + base[NEXT[NEXT[s]]]) for s in range(4))


class Checkpoints:
    """Costs after every ``gap`` turns from the end; the gap doubles whenever there are more than that many."""

    def __init__(self):
        self.gap, self.turns, self.costs, self._kept = 4, 0, END, [END]

    def add(self, initial: str, fault: int) -> None:
        self.costs, self.turns = before(self.costs, initial, fault), self.turns + 1
        if self.turns % self.gap == 0:
            self._kept.append(self.costs)
            if len(self._kept) > 2 * self.gap:
                self.gap, self._kept = 2 * self.gap, self._kept[::2]

    def at(self, turns_left: int) -> Costs:
        return self._kept[turns_left // self.gap]


Turn = tuple[str, str, int]  # role, text, fault
Edit = tuple[str, str | None, str | None]  # initial, role, text (None, None: deleted)


def edits_of(turns: list[Turn], rest: Costs, state: int) -> tuple[list[Edit], int]:
    """The cheapest edits of a block of turns that ``rest`` follows, and the state they end in."""
    costs = [rest]
    for role, _, fault in reversed(turns):
        costs.append(before(costs[-1], role[:1], fault))
    edits: list[Edit] = []
    for role, text, fault in turns:
        now, rest = costs.pop(), costs[-1]
        while now[state] != DELETE + rest[state] and now[state] == INSERT + now[NEXT[state]]:
            state = NEXT[state]
            edits.append(("I", NAMES[state], ""))
        cut, after = CUT_OFF * (fault == TRUNCATED), _kept(state, role[:1])
        if now[state] == DELETE + rest[state]:
            edits.append(("D", None, None))
        elif after is not None and now[state] == cut + rest[after]:
            state = after
            edits.append(("K", role, text))
        else:
            state = NEXT[state]
            edits.append(("R", NAMES[state], text))
    return edits, state


def closing(state: int) -> list[Edit]:
    """The turns still due after the last one."""
    return [("I", NAMES[s], "") for s in {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,)}.get(state, ())]


def _sweeps(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's turns twice, in one task: backwards without their text, then forwards."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    turns = rows.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    order = W.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.repartition("conv").withColumn("at", F.row_number().over(order))
    seen = F.row_number().over(W.partitionBy("conv", "role", "text").orderBy("at"))
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(end == "", BLANK).when(F.col("seen") > 1, DUPLICATE).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(WHOLE)
    known = placed.withColumn("seen", seen).withColumn("fault", fault)
    twice = known.withColumn("forward", F.explode(F.array(F.lit(False), F.lit(True))))
    place = F.when(F.col("forward"), F.col("at")).otherwise(-F.col("at"))
    return twice.select("conv", "turn", "role", "fault", "forward", place.alias("place"), F.when(F.col("forward"), F.col("text")).alias("text")
                        ).sortWithinPartitions("conv", "forward", "place")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Checkpoints, list[tuple[int | None, Turn]], list[Edit], bool]]:
    """For every stretch between two checkpoints: the conversation, its checkpoints, the turns, their edits, and
    whether the conversation ends here."""
    conv, points, held, left, state = None, None, [], 0, START  # no checkpoints: between two conversations
    for batch in by_size(batches, "text"):
        for key, turn, role, fault, forward, text in zip(*(batch[c].to_pylist() for c in ("conv", "turn", "role", "fault", "forward", "text"))):
            if not forward:
                if points is None:
                    conv, points, state = key, Checkpoints(), START
                points.add(role[:1], fault)
                left = points.turns
                continue
            held.append((turn, (role, text, fault)))
            left -= 1
            if left % points.gap == 0:
                edits, state = edits_of([t for _, t in held], points.at(left), state)
                if left == 0:
                    edits += closing(state)
                yield conv, points, held, edits, left == 0
                held = []
                if left == 0:
                    points = None


def _repaired(id_type: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 0
        for conv, _, _, edits, last in _blocks(batches):
            rows = [(k, *edit) for k, edit in enumerate((e for e in edits if e[1] is not None), place + 1)]
            if rows:
                places, initials, roles, texts = zip(*rows)
                yield pa.record_batch([pa.array([conv] * len(rows), id_type), pa.array(places, pa.int64()), pa.array(roles), pa.array(texts), pa.array(initials)],
                                      names=["conv_id", "turn", "role", "text", "edit"])
            place = 0 if last else place + len(rows)

    return run


class Report:
    """What is said about one conversation, from its blocks in order."""

    def __init__(self):
        self._faults, self._illegal, self._role = [0] * 4, 0, None
        self._first = self._latest = None
        self._numbers, self._audit, self._repaired = 0, [], None

    def add(self, turns: list[tuple[int | None, Turn]], edits: list[Edit]) -> None:
        for turn, (role, _, fault) in turns:
            self._faults[fault] += 1
            self._illegal += self._role is not None and self._role + role[:1] not in ("su", "ua", "au")
            self._role = role[:1]
            if turn is not None and turn != self._latest:
                self._first = turn if self._first is None else self._first
                self._latest, self._numbers = turn, self._numbers + 1
        self._audit.append("".join(e[0] for e in edits))
        lines = [f"{role}:{text}" for _, role, text in edits if role is not None]
        if lines and self._repaired is None:
            self._repaired = hashlib.sha256("\n".join(lines).encode())
        elif lines:
            self._repaired.update("\n".join(["", *lines]).encode())

    def row(self, cost: int) -> tuple:
        gaps = self._latest - self._first + 1 - self._numbers if self._numbers else 0
        return (gaps, *self._faults[1:], self._illegal, cost, "".join(self._audit), (self._repaired or hashlib.sha256()).hexdigest())


def _reported(id_type: pa.DataType):
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, report = [], Report()
        for conv, points, turns, edits, last in _blocks(batches):
            report.add(turns, edits)
            if last:
                rows.append((conv, *report.row(points.costs[START])))
                report = Report()
            if len(rows) == 1_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_id, turn`` (from 1), ``role, text`` and ``edit`` (K: kept, R: other role, I: inserted)."""
    kind = rows.schema[id_col].dataType
    return _sweeps(rows, id_col, turn_col, role_col, text_col).mapInArrow(
        _repaired(to_arrow_type(kind)), f"conv_id {kind.simpleString()}, turn long, role string, text string, edit string")


def report_repairs(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: turn numbers left out (``gaps``), its ``blank``, ``duplicate`` and ``truncated`` turns (each
    turn's first fault), neighbours whose roles don't follow each other (``illegal``), the ``cost`` and initials (``audit``) of the
    edits, and the SHA-256 of the repaired turns as ``role:text`` lines."""
    kind = rows.schema[id_col].dataType
    return _sweeps(rows, id_col, turn_col, role_col, text_col).mapInArrow(
        _reported(to_arrow_type(kind)), f"conv_id {kind.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
