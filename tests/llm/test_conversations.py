"""Repaired conversations against every possible way to repair them; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from metricmill.llm import conversations
from metricmill.llm.conversations import Repairer, Turn


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for role, text in turns:
        visible = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and what is left, the best of all edits whose result is well formed."""
    faults, found = faults_of(turns), []

    def search(i: int, kept: list[str], cost: int, audit: str) -> None:
        initials = "".join(k[:1] for k in kept)
        if cost > 4 * len(turns) or not re.fullmatch("s?(ua)*u?", initials) or not all(kept):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, audit, "\n".join(kept)))
        for role in ("user", "assistant"):
            search(i, [*kept, f"{role}:"], cost + 3, audit + "I")
        if i == len(turns):
            return
        role, text = turns[i]
        search(i + 1, kept, cost + 4, audit + "D")
        if faults[i] not in ("blank", "duplicate"):
            more = 3 * (faults[i] == "truncated")
            if role:
                search(i + 1, [*kept, f"{role}:{text}"], cost + more, audit + "K")
            for new in ("user", "assistant"):
                search(i + 1, [*kept, f"{new}:{text}"], cost + 3 + more, audit + "R")

    search(0, [], 0, "")
    return min(found)


def made_up(n: int) -> list[list[tuple[str, str]]]:
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Hi.", "What?", "Cut off", " ", "Yes! ", "No.\x0b", "Ünd"]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for _ in range(n)]


def test_edits_are_the_cheapest_of_all(spark):
    cases = made_up(600)
    rows = [(c, t, role, text, "clash") for c, turns in enumerate(cases) for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, fault string").repartition(5)
    got = {r.conv_id: r for r in conversations.reports(frame).collect()}
    edits = {}
    for e in conversations.repair(frame).collect():
        edits.setdefault(e.conv_id, []).append((e.position, e.edit, e.new_role, e.text))
    assert len(got) == len(cases)
    for c, turns in enumerate(cases):
        cost, audit, left = cheapest(turns)
        faults = faults_of(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (got[c].cost, got[c].audit) == (cost, audit), turns
        assert got[c].repaired_sha256 == hashlib.sha256(left.encode()).hexdigest()
        assert [got[c].blank, got[c].duplicate, got[c].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs) and got[c].gaps == 0
        mine = sorted(edits[c])
        assert "".join(e[1] for e in mine) == audit
        assert "\n".join(f"{role}:{text}" for _, _, role, text in mine if role is not None) == left


def test_null_and_repeated_turns(spark):
    rows = [(1, None, "user", "Hi."), (1, 4, None, None), (1, 4, "assistant", "Yo."), (1, 4, "assistant", "Yo."), (1, 9, "user", "Bye."),
            (None, 1, "user", "Hi."), (None, None, "assistant", "Yo.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversations.reports(frame).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit) == (4, 1, 1, "KDKDKI")
    assert (got[None].cost, got[None].audit) == (6, "IKKI")
    assert conversations.reports(frame.limit(0)).count() == conversations.repair(frame.limit(0)).count() == 0


@pytest.mark.parametrize("roles", [("user", "assistant"), ("user", "assistant", "system"), ("user", "assistant", "user", "assistant", "assistant")])
def test_settled_edits_leave_memory(roles):
    """A long conversation keeps few edits open."""
    repairer, given, most = Repairer(), 0, 0
    for i in range(3_000):
        given += len(list(repairer.add(Turn(1, i, roles[i % len(roles)], f"{i}.", None))))
        most = max(most, i - given)
    assert most < 10
    assert given + len(list(repairer.finish())) >= 3_000
