"""Chats made up for the tests, repaired and compared with a search through all edits."""

import hashlib
import random
import re

import pytest

from scoutlake.llm.conversation_repair import conversation_checksums, plan_repairs, repaired_messages


def all_repairs(rows, faults, made=()):
    """Every (cost, audit, messages) that gives a well-formed conversation, with at most two empty messages in a row."""
    if not rows:
        for more in ((), ("user", "assistant"), ("user",), ("assistant",)):
            messages = made + tuple((r, "") for r in more)
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in messages)):
                yield 2 * len(more), "I" * len(more), messages
        return
    (role, text), fault = rows[0], faults[0]
    for more in ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")):
        before = made + tuple((r, "") for r in more)
        if not re.match("s?(ua)*u?$", "".join(r[:1] or "-" for r, _ in before)):
            continue
        edits = [(3, "D", before)]
        if fault not in ("blank", "duplicate"):
            late = int(fault == "truncated")
            edits += [(late, "K", before + ((role, text),))] + [(2 + late, "R", before + ((r, text),)) for r in ("user", "assistant")]
        for cost, letter, now in edits:
            for c, audit, messages in all_repairs(rows[1:], faults[1:], now):
                yield 2 * len(more) + cost + c, "I" * len(more) + letter + audit, messages


def plain_repair(rows):
    """The expected plan and text of one conversation of (turn, role, text)."""
    fill = lambda x: " " if x is None else x
    rows = [(t, fill(r), fill(x)) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [r[:1] for _, r, _ in rows]
    cost, audit, messages = min(all_repairs([r[1:] for r in rows], faults))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), list(messages)


def repair(spark, rows, block_rows=256):
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, fault string, audit string")
    df = df.repartition(3)
    plans = plan_repairs(df, block_rows)
    repaired = repaired_messages(df, plans)
    messages = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id or -1, r.place)):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    sums = {r.conv_id: r.sha256 for r in conversation_checksums(repaired).collect()}
    for conv_id, found in messages.items():
        assert sums.pop(conv_id) == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in found).encode()).hexdigest()
    assert not sums
    return {r.conv_id: (tuple(r)[1:], messages.get(r.conv_id, [])) for r in plans.collect()}


@pytest.mark.parametrize("block", [256, 2])
def test_same_as_trying_all_edits(spark, block):
    """Also with blocks so small that most conversations are carried from block to block."""
    rnd = random.Random(block)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "", "tool"], ["Hi.", "Well?", "so", " ", " \n", "", None, "Ja! ", "é.", "No"]
    chats = {c: [(rnd.choice([None, *range(6)]), rnd.choice(roles), rnd.choice(texts)) for _ in range(rnd.randint(1, 4))] for c in range(150)}
    chats[None] = [(0, "user", "Hello."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    got = repair(spark, [(c, *row) for c, rows in chats.items() for row in rows], block)
    assert got == {c: plain_repair(rows) for c, rows in chats.items()}


def test_long_conversation(spark):
    """Two thousand turns, one of them lost: two neighbours of one role need one empty message, as early as possible."""
    rows = [(1, t, "assistant" if t % 2 else "user", f"Turn {t}. " + "word " * (40_000 if t == 5 else 3) + ".") for t in range(2001) if t != 1000]
    (plan, messages), = repair(spark, rows).values()
    # The rows 999 and 1001 are both the assistant's, and the last row, the user's, lacks its answer.
    assert plan[:6] == (1, 0, 0, 0, 1, 4) and plan[6].count("K") == 2000 and plan[6].count("I") == 2
    assert [r for r, _ in messages] == ["user", "assistant"] * 1001


def test_no_rows(spark):
    assert repair(spark, []) == {}
