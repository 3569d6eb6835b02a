"""Repairing conversations so that their turns alternate as a chat model expects.

A repaired conversation is empty or has, after at most one system turn, user and
assistant turns in pairs.  Every turn is kept, given another role or deleted, and
empty turns can be inserted; of all ways to get there the cheapest is taken.

The search is Viterbi's, over the role of the turn that came last.  Its survivors,
one for each role, share a tree of edits in which a branch goes as soon as no
survivor descends from it.  Once all survivors descend from one edit, everything
up to it is settled and leaves the tree, so a task holds only the open end of one
conversation.  That end is short unless a long run of turns with one role leaves
open, until the conversation ends, which of them to change.  Equally cheap ways are
told apart by all their edits; the survivors' alphabetical order is carried along
for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # of a truncated turn that isn't deleted
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# Initials of the last turn's role; "" before the first turn. After each, a user or an assistant turn has to come.
_NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_MAY_END = ("", "a")
# What it takes at most to go on from one state as if from another: insert a turn, and delete a later system turn.
_CATCH_UP = COSTS[INSERT] + COSTS[DELETE]
_BATCH_ROWS = 2_000

_EDITS = "conv_id long, position long, edit string, turn long, role string, new_role string, text string, fault string, cost long"
_REPORTS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """What becomes of a turn, or a new turn where ``turn`` is None; a deleted turn has no new role."""

    kind: str
    turn: Turn | None
    new_role: str | None
    cost: int


class _Node:
    """An edit in the tree, with the edits that survivors made after it."""

    __slots__ = ("children", "edit", "parent")

    def __init__(self, parent: _Node | None, edit: Edit | None):
        self.parent, self.edit, self.children = parent, edit, set()
        if parent is not None:
            parent.children.add(self)


class _Path(NamedTuple):
    """A way to a state: its cost, its alphabetical order among all ways, and its last node with edits still to add."""

    cost: int
    order: tuple[int, str]
    node: _Node
    edits: tuple[Edit, ...]


class Repairer:
    """Takes the turns of one conversation in order and gives out edits as they become certain."""

    def __init__(self) -> None:
        self.root = _Node(None, None)
        self.heads = {self.root}
        self.survivors = self._insert({"": _Path(0, (0, ""), self.root, ())})
        self._settle()

    def _insert(self, paths: dict[str, _Path]) -> dict[str, _Path]:
        """Also reach states by inserting turns; more than two in a row are never cheaper."""
        for _ in range(2):
            for state, path in list(paths.items()):
                role = _NEXT_ROLE[state]
                self._offer(paths, role[0], path, Edit(INSERT, None, role, COSTS[INSERT]))
        return paths

    @staticmethod
    def _offer(paths: dict[str, _Path], state: str, path: _Path, edit: Edit) -> None:
        rank, since = path.order
        new = _Path(path.cost + edit.cost, (rank, since + edit.kind), path.node, (*path.edits, edit))
        if state not in paths or new[:2] < paths[state][:2]:
            paths[state] = new

    def _settle(self) -> None:
        """Put the survivors' new edits into the tree, and cut the branches without survivors."""
        before, self.heads = self.heads, set()
        for state, path in self.survivors.items():
            node = path.node
            for edit in path.edits:
                node = _Node(node, edit)
            self.survivors[state] = path._replace(node=node, edits=())
            self.heads.add(node)
        for node in before - self.heads:
            while not node.children and node.parent is not None and node not in self.heads:
                node.parent.children.discard(node)
                node = node.parent

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; yields the edits that every survivor now agrees on."""
        extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
        reached: dict[str, _Path] = {}
        for state, path in self.survivors.items():
            self._offer(reached, state, path, Edit(DELETE, turn, None, COSTS[DELETE]))
            if turn.fault in (BLANK, DUPLICATE):
                continue
            role = _NEXT_ROLE[state]
            self._offer(reached, role[0], path, Edit(REROLE, turn, role, COSTS[REROLE] + extra))
            initial = turn.role[:1]
            if initial == role[0] or (initial == "s" and state == ""):
                self._offer(reached, initial, path, Edit(KEEP, turn, turn.role, COSTS[KEEP] + extra))
        # Every way has now used up the same turns, so none is the beginning of another and ranks can stand for them.
        ranks = {order: (i, "") for i, order in enumerate(sorted(path.order for path in reached.values()))}
        survivors = self._insert({state: path._replace(order=ranks[path.order]) for state, path in reached.items()})
        least = min(path.cost for path in survivors.values())
        self.survivors = {state: path for state, path in survivors.items() if path.cost <= least + _CATCH_UP}
        self._settle()
        while len(self.root.children) == 1 and self.root not in self.heads:
            (self.root,) = self.root.children
            self.root.parent = None
            yield self.root.edit

    def finish(self) -> Iterator[Edit]:
        """The edits that were still open, by the cheapest way to a proper end."""
        node = min((path for state, path in self.survivors.items() if state in _MAY_END), key=itemgetter(0, 1)).node
        edits = []
        while node is not self.root:
            edits.append(node.edit)
            node = node.parent
        yield from reversed(edits)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        yield from map(Turn, *(batch[name].to_pylist() for name in Turn._fields))


def _edits(turns: Iterator[Turn]) -> Iterator[Edit]:
    repairer = Repairer()
    for turn in turns:
        yield from repairer.add(turn)
    yield from repairer.finish()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, turns in groupby(_turns(batches), attrgetter("conv_id")):
            for i, e in enumerate(_edits(turns)):
                t = e.turn or Turn(conv_id, None, None, "", None)
                yield conv_id, i, e.kind, t.turn, t.role, e.new_role, t.text, t.fault, e.cost

    return _batches(rows(), _schema(_EDITS))


def _report(conv_id: int | None, edits: Iterator[Edit]) -> tuple:
    """One conversation's faults, edits and the digest of what is left of it, gathered edit by edit."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    illegal = cost = distinct = 0
    first = last = before = None
    audit, digest, separator = [], hashlib.sha256(), b""
    for e in edits:
        audit.append(e.kind)
        cost += e.cost
        if e.turn is not None:
            if e.turn.fault:
                faults[e.turn.fault] += 1
            illegal += before is not None and before + e.turn.role[:1] not in ("su", "ua", "au")
            before = e.turn.role[:1]
            if e.turn.turn is not None:
                first = e.turn.turn if first is None else first
                distinct += e.turn.turn != last
                last = e.turn.turn
        if e.new_role is not None:
            digest.update(separator + f"{e.new_role}:{e.turn.text if e.turn else ''}".encode())
            separator = b"\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (_report(conv_id, _edits(turns)) for conv_id, turns in groupby(_turns(batches), attrgetter("conv_id")))
    return _batches(rows, _schema(_REPORTS))


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one partition and in order."""
    either = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), either("role"), either("text"))
    width = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")  # needs no shuffle of its own
    end = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    fault = F.when(end == "", BLANK).when(F.row_number().over(same) > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED)
    return rows.repartition(width, "conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation, in order; what has a ``new_role`` is the repaired conversation.

    Turns come in the order of ``turn``, nulls first; repeated turns by role and
    text.  A turn's first fault counts: ``blank`` without visible text, ``duplicate``
    when role and text came before in the conversation, ``truncated`` when it doesn't
    end with one of ``.!?``.  Blank and duplicate turns are always deleted.  A null
    role or text counts as empty; turns without a conv_id make up one conversation.
    """
    return _in_order(conversations).mapInArrow(_edit_rows, _EDITS)


def reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation that :func:`repair` would give edits for.

    Faults and missing turn numbers as counts, illegal successions of roles, the
    cost and the initials of the edits, and the SHA-256 of the repaired turns, each
    as ``role:text`` on a line.  The digest is taken turn by turn.
    """
    return _in_order(conversations).mapInArrow(_report_rows, _REPORTS)
