"""Cheapest repair of damaged conversations, with the list of edits that makes it.

A sound conversation is an optional system turn followed by one or more
pairs of a user and an assistant turn, or nothing.  Each row is kept,
deleted or given another role, and empty turns can be inserted; the edits'
initials (Keep, Delete, Rerole, Insert) are the audit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.session import ship_code_of

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"

# What was said so far: nothing, or last a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
        ("a", USER): ASSISTANT}
TURNS = {"u": "user", "a": "assistant"}

AUDITED = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """A string of edits as a node that shares its prefix with other strings.

    ``up[k]`` is the prefix shorter by 2**k edits, and ``hash`` a rolling
    hash of the whole string.
    """

    __slots__ = ("edit", "depth", "hash", "up")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit = edit
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(edit)) % _PRIME if before else 0
        self.up = [before] if before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def prefix(self, depth: int) -> Edits:
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def text(self, after: int = 0) -> str:
        """The edits that follow the first ``after``."""
        found, node = [], self
        while node.depth > after:
            found.append(node.edit)
            node = node.up[0]
        return "".join(reversed(found))


def common_prefix(a: Edits, b: Edits) -> int:
    """Length of the longest common prefix, by binary search over prefix hashes.

    The prefixes found are then compared edit by edit down to the node they
    share, so that different strings of one hash don't pass for equal.
    """
    a, b = a.prefix(b.depth), b.prefix(a.depth)
    if a.hash != b.hash:
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        a, b = a.up[0], b.up[0]
    found = a.depth
    while a is not b and a.depth:
        if a.edit != b.edit:
            found = a.depth - 1
        a, b = a.up[0], b.up[0]
    return found


def comes_first(a: Edits, b: Edits) -> bool:
    same = common_prefix(a, b)
    if same in (a.depth, b.depth):
        return a.depth < b.depth
    return a.prefix(same + 1).edit < b.prefix(same + 1).edit


class Way(NamedTuple):
    cost: int
    edits: Edits
    digest: Any  # of the repaired text


class Repair:
    """The cheapest edits so far for each way the repaired rows can end.

    Rows are taken one by one and their texts go into the digests at once,
    so of a long conversation only the edits stay in memory.
    """

    def __init__(self):
        self.ways = {NOTHING: Way(0, Edits(), hashlib.sha256())}
        self._insert()

    def _offer(self, ways: dict[int, Way], start: int, end: int, cost: int, edit: str, said: str | None) -> None:
        """Put the way from ``start`` to ``end`` into ``ways`` if it beats the one there."""
        before, known = self.ways[start], ways.get(end)
        cost += before.cost
        if known and known.cost < cost:
            return
        edits, digest = Edits(before.edits, edit), before.digest
        if known and known.cost == cost and not comes_first(edits, known.edits):
            return
        if said is not None:
            digest = digest.copy()
            digest.update((said if start == NOTHING else "\n" + said).encode())
        ways[end] = Way(cost, edits, digest)

    def _insert(self) -> None:
        for start in (NOTHING, SYSTEM, ASSISTANT, USER):
            if start in self.ways:
                role = "a" if start == USER else "u"
                self._offer(self.ways, start, NEXT[role, start], INSERT, "I", f"{TURNS[role]}:")

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        ways: dict[int, Way] = {}
        for start in self.ways:
            self._offer(ways, start, start, DELETE, "D", None)
            if must_go:
                continue
            extra = TRUNCATED * truncated
            if (role[:1], start) in NEXT:
                self._offer(ways, start, NEXT[role[:1], start], extra, "K", f"{role}:{text}")
            other = "a" if start == USER else "u"
            self._offer(ways, start, NEXT[other, start], REROLE + extra, "R", f"{TURNS[other]}:{text}")
        self.ways = ways
        self._insert()

    def result(self) -> tuple[int, str, str]:
        """Cost, audit and digest of the cheapest repair; of several, the one whose audit comes first."""
        best, other = self.ways[NOTHING], self.ways[ASSISTANT]
        if other.cost < best.cost or other.cost == best.cost and comes_first(other.edits, best.edits):
            best = other
        return best.cost, best.edits.text(), best.digest.hexdigest()


class _Conversation:
    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.repair, self.role, self.turn = Repair(), None, None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        if turn is not None and self.turn is not None:
            self.counts["gaps"] += max(turn - self.turn - 1, 0)
        self.turn = turn
        if self.role is not None:
            self.counts["illegal"] += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        said = text.rstrip(SPACE)
        fault = ("blank" if not said else "duplicate" if seen
                 else "truncated" if said[-1] not in ".!?" else None)
        if fault:
            self.counts[fault] += 1
        self.repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")

    def row(self) -> dict:
        cost, audit, digest = self.repair.result()
        return {"conv_id": self.conv_id, **self.counts, "cost": cost, "audit": audit, "repaired_sha256": digest}


def _audit_rows(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        found = []
        for conv_id, turn, role, text, seen in zip(*(x.to_pylist() for x in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    found.append(current.row())
                current = _Conversation(conv_id)
            current.add(turn, role, text, seen)
        yield pa.RecordBatch.from_pylist(found, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def _in_order(conversations: DataFrame) -> DataFrame:
    """Rows by conversation, with ``seen``: an earlier row has the same role and text."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    text = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    return (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
            .repartition("conv_id").withColumn("seen", F.row_number().over(same) > 1))


_ORDER = ["turn", "role", "text", "seen"]


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``conversations``: conv_id, turn, role, text; other columns are ignored.
    A conversation's rows are read by turn, null turns first, equal turns by
    role and text.  A null role or text is one space.  ``gaps`` counts the
    missing turn numbers, ``illegal`` the neighbours whose roles can't follow
    each other; of blank, duplicate and truncated each row counts as the
    first that holds.  Blank and duplicate rows must be deleted.  Of several
    cheapest audits the first in ASCII order is taken.  ``repaired_sha256``
    is the digest of the repaired ``role:text`` lines, see
    ``repaired_turns``.  Null ids form one conversation; no rows give none.
    """
    ship_code_of(conversations.sparkSession, audit_conversations)
    rows = _in_order(conversations).sortWithinPartitions("conv_id", *_ORDER)
    schema = AUDITED.format(id=dict(conversations.dtypes)["conv_id"])
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(lambda batches: _audit_rows(batches, arrow), schema)


def repaired_turns(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Conversations after the edits of their audits: conv_id, turn (from 0), role, text."""
    so_far = Window.partitionBy("conv_id").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edits = (audits.select("conv_id", F.length(F.replace("audit", F.lit("D"), F.lit(""))).alias("turns"),
                           F.posexplode(F.split("audit", "")).alias("step", "edit"))
             .where("edit != ''")
             .withColumn("row", F.when(F.col("edit") != "I", F.count_if(F.col("edit") != "I").over(so_far)))
             .withColumn("turn", F.count_if(F.col("edit") != "D").over(so_far) - 1).where("edit != 'D'"))
    rows = _in_order(conversations).select(
        F.col("conv_id").alias("_conv"), "role", "text",
        F.row_number().over(Window.partitionBy("conv_id").orderBy(*_ORDER)).alias("_row"))
    # Only a system turn at the start makes their number odd.
    due = F.when((F.col("turn") + F.col("turns")) % 2 == 0, "user").otherwise("assistant")
    return (edits.join(rows, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("row") == F.col("_row")), "left")
            .select("conv_id", "turn", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))
