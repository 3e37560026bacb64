"""Repairs of conversations made up for the tests, against a version that keeps all edits as plain text."""

from __future__ import annotations

import hashlib
import random

from tessera.llm import chat_repair

NEXT = {("s", "^"): "s", ("u", "^"): "u", ("u", "s"): "u", ("u", "a"): "u", ("a", "u"): "a"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, audit and turns by trying all edits at every row."""
    def offer(ways, end, cost, audit, turns):
        if end not in ways or (cost, audit) < ways[end][:2]:
            ways[end] = (cost, audit, turns)

    def insert(ways):
        for _ in range(3):
            for last, (cost, audit, turns) in list(ways.items()):
                for role in "ua":
                    if (role, last) in NEXT:
                        offer(ways, NEXT[role, last], cost + 5, audit + "I", [*turns, f"{NAMES[role]}:"])
        return ways

    ways, seen = insert({"^": (0, "", [])}), set()
    for role, text in rows:
        said, before = text.strip(" \t\n\v\f\r"), ways
        ways = {}
        for last, (cost, audit, turns) in before.items():
            offer(ways, last, cost + 2, audit + "D", turns)
            if said and (role, text) not in seen:
                cost += 0 if said[-1] in ".!?" else 5
                if (role[:1], last) in NEXT:
                    offer(ways, NEXT[role[:1], last], cost, audit + "K", [*turns, f"{role}:{text}"])
                for other in "ua":
                    if (other, last) in NEXT:
                        offer(ways, NEXT[other, last], cost + 1, audit + "R", [*turns, f"{NAMES[other]}:{text}"])
        seen.add((role, text))
        insert(ways)
    return min((ways[end] for end in "^a" if end in ways), key=lambda way: way[:2])


def test_audits_and_repaired_turns_equal_the_plain_version(spark):
    drawn = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut of", "\t\n", None, "é?  ", "", "Why?"]
    talks = {i: [(drawn.choice(roles), drawn.choice(texts)) for _ in range(drawn.randrange(1, 14))] for i in range(300)}
    talks[300] = [(NAMES["ua"[i % 2]], f"{i}.") for i in range(3001)]  # a long one, short of an answer
    rows = [(i, turn, role, text, "x", "y") for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    drawn.shuffle(rows)
    talk = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string, audit string")
    audits = chat_repair.audit_conversations(talk)
    found = {r.conv_id: r for r in audits.collect()}
    turns: dict = {i: {} for i in talks}
    for r in chat_repair.repaired_turns(talk, audits).collect():
        turns[r.conv_id][r.turn] = f"{r.role}:{r.text}"
    assert set(found) == set(talks)
    for i, talk in talks.items():
        cost, audit, expected = plain_repair([(role or " ", " " if text is None else text) for role, text in talk])
        assert (found[i].cost, found[i].audit) == (cost, audit)
        assert [turns[i][k] for k in range(len(turns[i]))] == expected
        assert found[i].repaired_sha256 == hashlib.sha256("\n".join(expected).encode()).hexdigest()


def test_faults_are_counted_once_a_row(spark):
    rows = [(1, 5, "user", "Hi."), (1, None, "system", " \f"), (1, 9, "user", "Hi."), (1, 7, "user", "cut"), (1, 9, "tool", "Ok."),
            (None, 0, "user", "alone.")]
    found = {r.conv_id: r for r in chat_repair.audit_conversations(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    r = found[1]  # by turn: system, Hi., cut, tool, Hi.
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (2, 1, 1, 1, 3)
    assert (r.audit, r.cost) == ("DKDRD", 7) and (found[None].audit, found[None].cost) == ("D", 2)
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_repair.audit_conversations(nothing).count() == 0


def test_strings_that_share_a_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(chat_repair, "_PRIME", 1)  # every hash is zero now
    nodes = {}
    for text in ("KDKDK", "KDRDK", "KDR", "KDKDKI", "D"):
        node = chat_repair.Edits()
        for edit in text:
            node = chat_repair.Edits(node, edit)
        nodes[text] = node
    for a in nodes:
        for b in nodes:
            assert a == b or chat_repair.comes_first(nodes[a], nodes[b]) == (a < b)
