"""The cheapest edits that turn damaged conversations into alternating ones.

A sound conversation has an optional system turn, then user and assistant turns in
pairs; no turn is blank or repeats an earlier one. Turns can be kept, given another role,
deleted or inserted, each at a price, and the cheapest series of edits is found by
dynamic programming over the role of the last turn.

Each role state remembers its best series as a path in a tree of edits. An edit that no
state needs any more is dropped, and once all states descend from one edit, everything up
to it is final and is handed on. Memory holds only the edits still open, however long the
conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
USER, ASSISTANT = "user", "assistant"
# Initial of the last role -> the role that has to follow. "" is the start, "s" a system turn.
NEXT = {"": USER, "s": USER, "a": USER, "u": ASSISTANT}
WHOLE = ("", "a")
SOUND_PAIRS = {"su", "ua", "au"}
# What it costs at most to go on from the first state as one could from the second.
BRIDGES = {
    ("a", ""): DELETE, ("u", ""): INSERT + DELETE,
    ("", "s"): 0, ("a", "s"): 0, ("u", "s"): INSERT,
    ("", "u"): INSERT, ("s", "u"): INSERT, ("a", "u"): INSERT,
    ("", "a"): 0, ("s", "a"): 2 * INSERT, ("u", "a"): INSERT,
}


@dataclass(slots=True)
class Edit:
    """A node of the tree: one edit, the edit before it, and how many paths go on from it."""

    kind: str
    role: str
    text: str
    before: "Edit | None"
    used: int = 0


@dataclass(slots=True)
class Survivor:
    """The best series of edits that ends in one state. `rank` orders the series of all
    states as strings. They hold equally many turns and end with one, so none begins
    another, and ranks also order whatever continues them."""

    cost: int
    rank: int
    edit: Edit


class Repair:
    """Edits of one conversation whose turns arrive in order."""

    def __init__(self) -> None:
        self.root = Edit("", "", "", None, 2)  # used by itself and by the start
        self.states = {"": Survivor(0, 0, self.root)}

    def add(self, role: str, text: str, deleted: bool, truncated: bool) -> list[Edit]:
        """Take the next turn; return the edits that are final now."""
        steps = []
        for state, inserts, cost, survivor in self._inserted():
            rank, extra = survivor.rank, TRUNCATED * truncated
            steps.append((state, cost + DELETE, rank, inserts, ("D", role, text), survivor))
            if deleted:
                continue
            follows = NEXT[state]
            steps.append((follows[0], cost + REROLE + extra, rank, inserts, ("R", follows, text), survivor))
            if role[:1] == follows[0] or (state == "" and role[:1] == "s"):
                steps.append((role[0], cost + extra, rank, inserts, ("K", role, text), survivor))
        return self._advance(steps)

    def end(self) -> tuple[int, list[Edit]]:
        """(cost, the remaining edits) after the last turn."""
        steps = [
            ("", cost, survivor.rank, inserts, None, survivor)
            for state, inserts, cost, survivor in self._inserted()
            if state in WHOLE
        ]
        best = min(steps, key=lambda s: (s[1], s[2], s[3]))
        return best[1], self._advance([best])

    def _inserted(self) -> Iterator[tuple[str, str, int, Survivor]]:
        """Each state with the states that inserted turns lead to from it."""
        for state, survivor in self.states.items():
            inserts, cost = "", survivor.cost
            for _ in range(3):
                yield state, inserts, cost, survivor
                state, inserts, cost = NEXT[state][0], inserts + "I", cost + INSERT

    def _advance(self, steps: list[tuple]) -> list[Edit]:
        """Keep the best step into each state: the cheapest, then the least as a string."""
        best: dict[str, tuple] = {}
        for step in steps:
            key = (step[1], step[2], step[3] + (step[4][0] if step[4] else ""))
            if step[0] not in best or key < best[step[0]][0]:
                best[step[0]] = (key, step)
        # A state that another one can stand in for at a lower price is out.
        order = [
            s for s in best
            if not any(best[o][0][0] + BRIDGES.get((o, s), best[s][0][0]) < best[s][0][0] for o in best)
        ]
        order.sort(key=lambda s: best[s][0][1:])
        previous, self.states = self.states, {}
        for rank, state in enumerate(order):
            _, (_, cost, _, inserts, last, survivor) = best[state]
            edit, last_role = survivor.edit, next(s for s, v in previous.items() if v is survivor)
            for _ in inserts:
                role = NEXT[last_role]
                edit, last_role = self._grown(edit, ("I", role, "")), role[0]
            if last:
                edit = self._grown(edit, last)
            edit.used += 1
            self.states[state] = Survivor(cost, rank, edit)
        for survivor in previous.values():
            self._release(survivor.edit)
        return self._settled()

    @staticmethod
    def _grown(edit: Edit, what: tuple[str, str, str]) -> Edit:
        edit.used += 1
        return Edit(*what, edit)

    def _release(self, edit: Edit | None) -> None:
        """Drop a path as far as nothing else needs it."""
        while edit is not None:
            edit.used -= 1
            if edit.used:
                return
            edit = edit.before

    def _path(self, edit: Edit) -> list[Edit]:
        """The edits after the root, up to `edit`."""
        path = []
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        return path[::-1]

    def _settled(self) -> list[Edit]:
        """Hand on what all survivors share and let the tree begin after it. The root is
        used once by itself; while only one edit continues it, that edit is shared."""
        if self.root.used > 2:
            return []
        path = self._path(next(iter(self.states.values())).edit)
        final = []
        for edit in path:
            if self.root.used > 2:
                break
            final.append(edit)
            self.root, edit.before = edit, None
            edit.used += 1
        return final


SENTENCE_END = re.compile(r"[.!?]")


class Conversation:
    """Faults, repair and totals of one conversation whose turns arrive in order."""

    def __init__(self) -> None:
        self.repair = Repair()
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.last_role = 0, None
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.cost = 0

    def add(self, turn: int | None, role: str, text: str) -> list[Edit]:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in SOUND_PAIRS
        self.last_role = role
        content = text.rstrip(SPACE)
        same = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = None
        if not content:
            fault = "blank"
        elif same in self.seen:
            fault = "duplicate"
        elif not SENTENCE_END.match(content[-1]):
            fault = "truncated"
        self.seen.add(same)
        if fault:
            self.faults[fault] += 1
        return self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def end(self) -> list[Edit]:
        self.cost, rest = self.repair.end()
        return rest

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(id, conversation, final edits, ended) while rows of (id, turn, role, text), sorted
    by id and turn, pass by."""
    current, last = None, None
    for batch in batches:
        for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or key != last:
                if current is not None:
                    yield last, current, current.end(), True
                current, last = Conversation(), key
            yield key, current, current.add(turn, role or "", text or ""), False
    if current is not None:
        yield last, current, current.end(), True


ROWS = 10_000


def _edited_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, rows, step = ["id", "step", "edit", "role", "text"], [], 0
    for key, _, edits, ended in _conversations(batches):
        for edit in edits:
            rows.append((key, step, edit.kind, edit.role, edit.text))
            step += 1
        step = 0 if ended else step
        if len(rows) >= ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], TURNS)
            rows = []
    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], TURNS)


TURNS = pa.schema(
    [("id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SUMMARY = pa.schema(
    [("id", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, audit, digest, empty = [], [], hashlib.sha256(), True
    for key, conversation, edits, ended in _conversations(batches):
        for edit in edits:
            audit.append(edit.kind)
            if edit.kind != "D":
                digest.update(("" if empty else "\n").encode() + f"{edit.role}:{edit.text}".encode())
                empty = False
        if ended:
            values = [conversation.gaps, *conversation.faults.values(), conversation.illegal, conversation.cost]
            rows.append({"id": key, **dict(zip(COUNTS, values)), "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            audit, digest, empty = [], hashlib.sha256(), True
        if len(rows) >= ROWS:
            yield pa.RecordBatch.from_pylist(rows, SUMMARY)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, SUMMARY)


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with all of a conversation in one partition, in order."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text"
    )
    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of (conv_id, turn, role, text), one row per edit:
    (conv_id, step, edit, role, text).

    `edit` is K for a turn kept, R for one given another role, D for one deleted and I for
    one inserted with an empty text; `step` counts them from 0. Rows without D, in order of
    `step`, are the sound conversation.

    Turns are taken by `turn`, nulls first, then role and text. A blank turn and one that
    repeats role and text of an earlier one must be deleted. Costs: another role 3, deletion
    4, insertion 3, and 3 for each turn that stays without . ! or ? at its end. Among
    equally cheap series the least as a string wins. A null role or text is an empty one; rows with a
    null conv_id are one conversation; an empty table gives an empty result. Other columns
    don't matter.

    The turns of one conversation pass through one task, one after the other, and are
    never held together; a digest of each distinct turn is.
    """
    schema = "conv_id long, step long, edit string, role string, text string"
    return _in_order(turns).mapInArrow(_edited_turns, schema.replace("conv_id", "id")).withColumnRenamed("id", "conv_id")


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): its faults and its repair.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated:
    turns by their first fault; illegal: neighbouring roles that may not follow each other;
    cost and audit: price and kinds of the edits; repaired_sha256: digest of the
    `role:text` lines that remain. Rules are those of `repaired_turns`.
    """
    counts = ", ".join(f"{name} long" for name in COUNTS)
    found = _in_order(turns).mapInArrow(_summaries, f"id long, {counts}, audit string, repaired_sha256 string")
    return found.withColumnRenamed("id", "conv_id")
