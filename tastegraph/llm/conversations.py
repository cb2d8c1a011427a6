"""Repair chat conversations with the cheapest edits: system turn first if any, then user and assistant in turn.

Every turn is kept, given another role or deleted, and empty turns can be inserted. Blank turns and repetitions
of an earlier turn must go; a turn that stops in the middle of a sentence may stay, at a price. The sequence of the
roles that are left must be that of ``(system? (user assistant)+)?``.

The turns of a conversation reach one task in order. It keeps, for each of the four states of this pattern, the
cheapest edits so far as one small backpointer per turn, whatever Arrow batch the turn came in. As soon as one state
can still win, the edits up to there are final and their turns leave the task. Only turns that wait for a later
decision stay; long queues of them, with their backpointers, overflow to a temporary file of the task.

Defined results: null roles and texts count as one space, so such texts are blank. Turns with a null number come first.
Turns of one number are ordered by role and text, and of equal turns the first one is the original. Rows with a null
conversation id are one conversation. An empty table gives an empty table. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3
SPACE = " \t\n\v\f\r"
#: Turns that wait in memory for a decision before they overflow to a file.
WAITING = 10_000

# States of the role pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
NEW_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: The state and the number of insertions after inserting as many empty turns as can be useful.
INSERTED = {
    START: [(START, 0), (USER, 1), (ASSISTANT, 2)],
    SYSTEM: [(SYSTEM, 0), (USER, 1), (ASSISTANT, 2)],
    USER: [(USER, 0), (ASSISTANT, 1)],
    ASSISTANT: [(ASSISTANT, 0), (USER, 1)],
}
#: ``AHEAD[q][p]``: from state q, all that is left costs at most so much more than from state p.
AHEAD = [[0, 0, 3, 0], [6, 0, 3, 6], [7, 3, 0, 3], [4, 0, 3, 0]]

EDIT_SCHEMA = "conv_id string, turn string, role string, text string, fault string, edit string, new_role string"
SUMMARY_SCHEMA = (
    "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
    " audit string, repaired_sha256 string"
)


class Repair:
    """The cheapest edits of one conversation whose turns are given one after the other."""

    def __init__(self, waiting: int = WAITING):
        self.limit = waiting
        #: Cost and rank of the cheapest edits that end in each state; of equal costs the alphabetically first edits win.
        self.best = {START: (0, 0)}
        self.turns, self.back = [], []
        self.file, self.parts = None, []

    def add(self, turn: tuple) -> Iterator[tuple]:
        """Take the next turn; gives the turns whose edits are now final."""
        role, fault = turn[1], turn[3]
        found = {}
        for state, (cost, rank) in self.best.items():
            found.setdefault(state, []).append((cost + DELETE, rank, "D", state))
            if fault in ("blank", "duplicate"):
                continue
            for at, inserted in INSERTED[state]:
                spent = cost + inserted * INSERT + (TRUNCATED if fault else 0)
                kept = NEXT.get((role[:1], at))
                if kept is not None:
                    found.setdefault(kept, []).append((spent + KEEP, rank, "I" * inserted + "K", state))
                given = NEXT.get(("a" if at == USER else "u", at))
                found.setdefault(given, []).append((spent + REROLE, rank, "I" * inserted + "R", state))
        least = {state: min(ways) for state, ways in found.items()}
        ranks = {state: i for i, state in enumerate(sorted(least, key=lambda s: least[s][1:3]))}
        best = {state: (way[0], ranks[state]) for state, way in least.items()}
        self.best = {
            p: own for p, own in best.items() if not any((c + AHEAD[q][p], r) < own for q, (c, r) in best.items() if q != p)
        }
        self.turns.append(turn)
        self.back.append({state: least[state][2:] for state in self.best})
        if len(self.best) == 1:
            yield from self._release(next(iter(self.best)))
        elif len(self.turns) >= self.limit:
            self._overflow()

    def end(self) -> Iterator[tuple]:
        """The rest of the turns, and the turns inserted at the end."""
        closing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        last = min(self.best, key=lambda s: (self.best[s][0] + closing[s] * INSERT, self.best[s][1]))
        yield from self._release(last)
        yield from self._inserted(last, closing[last])

    def _inserted(self, state: int, count: int) -> Iterator[tuple]:
        for _ in range(count):
            state = ASSISTANT if state == USER else USER
            yield None, None, "", None, "I", NEW_ROLE[state]

    def _overflow(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        start = self.file.tell()
        pickle.dump(self.back, self.file)
        self.parts.append((start, self.file.tell()))
        pickle.dump(self.turns, self.file)
        self.turns, self.back = [], []

    def _load(self, at: int) -> list:
        self.file.seek(at)
        return pickle.load(self.file)

    def _release(self, state: int) -> Iterator[tuple]:
        """Follow the backpointers from ``state`` and give all waiting turns with their edits."""
        path = []
        for back in [self.back, *(start for start, _ in reversed(self.parts))]:
            for ways in reversed(self._load(back) if isinstance(back, int) else back):
                edits, before = ways[state]
                path.append((before, edits))
                state = before
        path.reverse()
        steps = iter(path)
        for turns in [*(at for _, at in self.parts), self.turns]:
            for turn in self._load(turns) if isinstance(turns, int) else turns:
                before, edits = next(steps)
                inserted = list(self._inserted(before, len(edits) - 1))
                yield from inserted
                at = {"user": USER, "assistant": ASSISTANT}[inserted[-1][5]] if inserted else before
                new_role = {"K": turn[1], "D": None, "R": "assistant" if at == USER else "user"}[edits[-1]]
                yield *turn, edits[-1], new_role
        self.turns, self.back, self.parts = [], [], []
        if self.file:
            self.file.close()
            self.file = None


def _fault(text: str, repeated: bool) -> str | None:
    said = text.strip(SPACE)
    if not said:
        return "blank"
    return "duplicate" if repeated else None if said[-1] in ".!?" else "truncated"


def _edits(batches: Iterator[pd.DataFrame], waiting: int = WAITING) -> Iterator[tuple]:
    """``(conversation, turn, role, text, fault, edit, new role)`` of every edit in order, conversation by conversation."""
    current, repair = None, None
    for batch in batches:
        for conversation, turn, role, text, repeated in zip(*(batch[c].tolist() for c in batch), strict=True):
            if repair is None or conversation != current:
                if repair:
                    yield from ((current, *edit) for edit in repair.end())
                current, repair = conversation, Repair(waiting)
            yield from ((current, *edit) for edit in repair.add((turn, role, text, _fault(text, repeated))))
    if repair:
        yield from ((current, *edit) for edit in repair.end())


def _frames(rows: Iterator[tuple], schema: str, size: int = 5_000) -> Iterator[pd.DataFrame]:
    names, full = [field.split()[0] for field in schema.split(",")], []
    for row in rows:
        full.append(row)
        if len(full) == size:
            yield pd.DataFrame(full, columns=names)
            full = []
    yield pd.DataFrame(full, columns=names)


class Summary:
    """Counts of one conversation's faults and edits, and a digest of its repaired turns."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.digest = 0, 0, [], hashlib.sha256()
        self.first = self.last = self.role = None
        self.turns = self.written = 0

    def add(self, turn: str | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = self.first or turn, turn, self.turns + 1
        if edit != "D":
            self.digest.update(f"{chr(10) if self.written else ''}{new_role}:{text}".encode())
            self.written += 1

    def row(self) -> tuple:
        gaps = int(self.last) - int(self.first) + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summaries(edits: Iterator[tuple]) -> Iterator[tuple]:
    current, summary = None, None
    for conversation, *edit in edits:
        if summary is None or conversation != current:
            if summary:
                yield current, *summary.row()
            current, summary = conversation, Summary()
        summary.add(*edit)
    if summary:
        yield current, *summary.row()


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns by conversation and number, with a mark on those whose role and text came earlier.

    The repetitions are found where equal turns meet, so a long conversation needs no memory of all its texts.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), text("role"), text("text"))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turns = turns.withColumn("repeated", F.row_number().over(earlier) > 1)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    return ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "repeated")


def _typed(result: DataFrame, conversations: DataFrame) -> DataFrame:
    return result.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every edit of every conversation: the turn as it was, its fault, the edit (K, R, D or I) and its new role.

    The repaired conversation is what has a ``new_role``. The rows of a conversation follow each other in order.
    """
    edited = _in_order(conversations).mapInPandas(lambda b: _frames(_edits(b), EDIT_SCHEMA), EDIT_SCHEMA)
    return _typed(edited, conversations).withColumn("turn", F.col("turn").cast("bigint"))


def summarize_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, wrong role changes, and the edits of
    ``repair_conversations`` with their cost and the digest of the repaired turns."""
    summaries = _in_order(conversations).mapInPandas(lambda b: _frames(_summaries(_edits(b)), SUMMARY_SCHEMA), SUMMARY_SCHEMA)
    return _typed(summaries, conversations)
