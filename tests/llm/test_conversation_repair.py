"""Conversation repairs against trying every edit sequence, on made-up chats."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from adloom.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def brute_force(rows):
    """Cheapest (cost, audit, lines) over all edit sequences, whole audits compared."""
    kinds, seen = [], set()
    for role, text in rows:
        body = text.rstrip(repair.SPACES)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else \
            "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        kinds.append(fault)

    @lru_cache(None)
    def best(i, written, inserts=0):
        """Repair of the rows from ``i`` on after the initials ``written``; three inserts in a row never pay."""
        found = [(0, "", ())] if i == len(rows) and written in ("", "ua") else []

        def then(cost, letter, role, text):
            after = {("s", ""): "s", ("u", ""): "u", ("u", "s"): "u", ("u", "ua"): "u", ("a", "u"): "ua"}.get(
                (role[0], written))
            if after:
                more, audit, lines = best(i, after, inserts + 1) if letter == "I" else best(i + 1, after)
                found.append((cost + more, letter + audit, (f"{role}:{text}", *lines)))
        if inserts < 3:
            then(2, "I", "user", "")
            then(2, "I", "assistant", "")
        if i < len(rows):
            more, audit, lines = best(i + 1, written)
            found.append((3 + more, "D" + audit, lines))
            if kinds[i] not in ("blank", "duplicate"):
                then(kinds[i] == "truncated", "K", *rows[i])
                then(2 + (kinds[i] == "truncated"), "R", "user", rows[i][1])
                then(2 + (kinds[i] == "truncated"), "R", "assistant", rows[i][1])
        return min(found, default=(10**6, "", ()))

    return best(0, ""), kinds


def chat(draw):
    roles = ["system", "user", "assistant", "user", "assistant", " ", "tool"]
    texts = ["Hello there.", "Yes!", "cut off in the", " ", "", "A question?", "Fine. \n", "Another answer."]
    return [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 7))]


def test_equals_trying_all_edits(spark):
    draw = random.Random(5)
    chats = {i: chat(draw) for i in range(300)}
    rows = [(i, turn, role, text, "x") for i, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    repairs = repair.repair_conversations(turns).cache()
    got = {r.conv_id: r for r in repairs.collect()}
    for i, turns_of in chats.items():
        (cost, audit, lines), kinds = brute_force(turns_of)
        row = got[i]
        assert (row.cost, row.audit) == (cost, audit), (turns_of, row)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(
            map(kinds.count, ("blank", "duplicate", "truncated")))
        initials = [role[0] for role, _ in turns_of]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    lines = {}
    for r in sorted(repair.repaired_turns(turns, repairs).collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(r)
    for i in chats:
        kept = lines.get(i, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in kept))
        joined = "\n".join(f"{r.role}:{r.text}" for r in kept)
        assert got[i].repaired_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_blocks_change_nothing(monkeypatch):
    draw = random.Random(6)

    def summary(rows):
        whole, seen = repair._Repair(1), set()
        for turn, row in enumerate(rows):
            whole.add(turn, *row, row in seen)
            seen.add(row)
        return whole.summary()

    chats = [sum((chat(draw) for _ in range(4)), []) for _ in range(60)]
    whole = [summary(rows) for rows in chats]
    for size in (1, 3, 7):
        monkeypatch.setattr(repair, "ROWS_PER_BLOCK", size)
        assert [summary(rows) for rows in chats] == whole


def test_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, 4, "user", "Hi.", ""), (1, 4, "user", "Hi.", ""), (1, 9, "assistant", "Yo.", ""),
            (None, 0, "user", "x" * 300_000 + ".", "")]
    got = {r.conv_id: r for r in repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:8] == (4, 1, 1, 0, 2, 6, "DKDK")
    assert got[None].audit == "KI"
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
