"""Cheapest repair of conversations whose roles don't alternate.

A repaired conversation has an optional system message, then user and assistant messages in
turn.  Four edits lead there: Keep a row, Rerole it to user or assistant, Delete it, or Insert an
empty message.  The repair is a lightest derivation: an item says that the first i rows are
repaired and what the last message is; an edit deduces the next item.  An agenda pops
the lightest item first, so the first complete conversation it pops is the cheapest.

An item weighs (cost, rows done, audit), the audit being its edits' initials.  No edit makes an item
lighter: each costs something or finishes a row.  Of two derivations of an item with equal cost
neither audit begins with the other, so the ASCII-least stays least whatever follows.  That is
what popping in this order needs to be right.

A conversation is read in blocks of rows.  Between blocks only the lightest item of each kind of last
message is carried on, so a task never holds the texts of a long conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
#: What a repaired part ends with: nothing, or a message whose role has this initial.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def next_role(last: str) -> str:
    """The initial of the user or assistant message that can follow."""
    return ASSISTANT if last == USER else USER


def fits(last: str, initial: str) -> bool:
    """Whether a message with this role initial can follow."""
    return initial == next_role(last) or (last == NOTHING and initial == SYSTEM)


class _Repair:
    """The cheapest repair of one conversation, fed block by block."""

    def __init__(self):
        # Lightest items so far in order of their audits: (last message, cost, audit as a chain of blocks).
        self.carried: list[tuple[str, int, tuple | None]] = [(NOTHING, 0, None)]

    def add(self, rows: list[tuple[str, str | None]], final: bool) -> None:
        """Continues with rows (role initial, fault); ``final`` ends the conversation."""
        # An audit starts with the place of the item that it continues, so audits compare as wholes.
        agenda = [(cost, 0, chr(place), last) for place, (last, cost, _) in enumerate(self.carried)]
        done, found = set(), []
        while agenda:
            cost, i, audit, last = heapq.heappop(agenda)
            if (i, last) in done:
                continue
            done.add((i, last))
            if i == len(rows):
                if not final or last in COMPLETE:
                    found.append((audit, last, cost))
                if final and last in COMPLETE:
                    break
                if not final:
                    continue  # the next block can insert before its first row just as well
            other = next_role(last)
            heapq.heappush(agenda, (cost + INSERT_COST, i, audit + INSERT, other))
            if i == len(rows):
                continue
            initial, fault = rows[i]
            heapq.heappush(agenda, (cost + DELETE_COST, i + 1, audit + DELETE, last))
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED_COST if fault else 0
            if fits(last, initial):
                heapq.heappush(agenda, (cost, i + 1, audit + KEEP, initial))
            if initial != other:
                heapq.heappush(agenda, (cost + REROLE_COST, i + 1, audit + REROLE, other))
        before = self.carried
        self.carried = [(last, cost, (before[ord(audit[0])][2], audit[1:])) for audit, last, cost in sorted(found)]

    def result(self) -> tuple[int, str]:
        """Cost and audit after the final block."""
        _, cost, chain = self.carried[0]
        parts = []
        while chain:
            chain, part = chain
            parts.append(part)
        return cost, "".join(reversed(parts))


def _plans(block_rows: int):
    """One plan for each run of rows with the same conv_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PLAN.split(", ")]
        conversation = started = None
        for batch in batches:
            plans = []
            for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
                if not started or conv_id != conversation:
                    if started:
                        plans.append(_planned(conversation, repair, rows, faults, turns, illegal))
                    conversation, started = conv_id, True
                    repair, rows, faults, illegal, before = _Repair(), [], {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
                    turns = [None, None, 0]  # first, last, how many
                if len(rows) == block_rows:
                    repair.add(rows, False)
                    rows = []
                rows.append((initial, fault))
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != turns[1]:
                    turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            yield pa.RecordBatch.from_pylist([dict(zip(names, p)) for p in plans], _plan_schema(names))
        if started:
            last = _planned(conversation, repair, rows, faults, turns, illegal)
            yield pa.RecordBatch.from_pylist([dict(zip(names, last))], _plan_schema(names))
    return run


def _plan_schema(names: list[str]) -> pa.Schema:
    return pa.schema([(n, pa.string() if n == "audit" else pa.int64()) for n in names])


def _planned(conversation, repair, rows, faults, turns, illegal) -> tuple:
    repair.add(rows, True)
    gaps = turns[1] - turns[0] + 1 - turns[2] if turns[2] else 0
    return conversation, gaps, *faults.values(), illegal, *repair.result()


def _messages(rows: DataFrame) -> DataFrame:
    """The rows with defaults for nulls and a digest that orders texts of one turn."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def plan_repairs(rows: DataFrame, block_rows: int = 256) -> DataFrame:
    """Finds the faults of each conversation and its cheapest repair.

    ``rows`` needs ``conv_id``, ``turn`` (numbers), ``role`` and ``text``; other columns are ignored.  Rows
    of a conversation count in order of turn, null turns first, then of role and of the text's SHA-256.

    Each row's first fault counts: blank (nothing but white space; always deleted), duplicate (role
    and text seen earlier; always deleted) or truncated (the last character is no ``.``, ``!`` or ``?``; costs 1
    unless deleted).  Keep costs 0, Rerole 2, Insert 2, Delete 3.

    Returns per conversation ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``: the initials of the
    cheapest edits in order, the ASCII-least of equally cheap ones.  Null roles and texts count as one space.
    Rows with a null conv_id are one conversation.  An empty table gives no rows.
    ``block_rows`` only bounds what a task holds of a conversation.
    """
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    fault = (F.when(F.col("last") == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    narrow = _messages(rows).select("conv_id", "turn", "role", "digest", F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1).alias("last"))
    # Dealt by conversation once; the window and the order in which rows are read both keep to that.
    checked = narrow.repartition("conv_id").select(
        "conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    return checked.sortWithinPartitions("conv_id", "turn", "role", "digest").select(
        "conv_id", "turn", "initial", "fault").mapInArrow(_plans(block_rows), PLAN)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's audit comes first, then its rows in order."""
    audit, at, place, last = "", 0, 0, NOTHING
    conversation = None
    for batch in batches:
        out = []

        def insert():
            nonlocal at, place, last
            while audit[at:at + 1] == INSERT:
                last, at, place = next_role(last), at + 1, place + 1
                out.append((conversation, place, INSERT, ROLES[last], ""))

        for conv_id, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if plan is not None:
                conversation, audit, at, place, last = conv_id, plan, 0, 0, NOTHING
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit != DELETE:
                last = role[0] if edit == KEEP else next_role(last)
                place += 1
                out.append((conversation, place, edit, role if edit == KEEP else ROLES[last], text))
            insert()
        columns = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))],
            ["conv_id", "place", "edit", "role", "text"])


def repaired_messages(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Applies the plans of ``plan_repairs`` to the same ``rows``.

    Returns the repaired messages: ``conv_id``, ``place`` (from 1), ``edit`` (K, R or I), ``role``
    and ``text``.  A conversation's messages lie in one partition, in order.
    """
    messages = _messages(rows).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit")
    return messages.unionByName(first, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "role", "digest").select("conv_id", "audit", "role", "text").mapInArrow(
        _apply, "conv_id long, place long, edit string, role string, text string")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        out = []
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 1:
                if digest:
                    out.append((conversation, digest.hexdigest()))
                conversation, digest = conv_id, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        yield _checksum_batch(out)
    if digest:
        yield _checksum_batch([(conversation, digest.hexdigest())])


def _checksum_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                      ["conv_id", "sha256"])


def conversation_checksums(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines ``role:text``, from the rows of
    ``repaired_messages`` as they come.  One without messages has no row."""
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_checksums, "conv_id long, sha256 string")
