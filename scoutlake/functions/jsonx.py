"""Recovering JSON objects from model text, entirely with Spark expressions.

Three extraction modes:
    strict    the whole text, trimmed
    balanced  the first '{' up to the brace that closes it; braces inside JSON
              strings (with backslash escapes) do not count
    outer     the first '{' up to the last '}'
A candidate counts only when it parses as exactly one JSON object with nothing
after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutlake.functions.text import col_, strip_ws

MODES = ("strict", "balanced", "outer")

def is_json_object(c) -> Column:
    """True when the text is one complete JSON object and nothing else.

    ``from_json`` ignores trailing text, so the candidate is wrapped in an array
    together with its own MD5; only a complete object followed by nothing but
    white space yields a two-element array whose second element is that hash.
    Single-quoted strings are refused, as standard JSON requires.
    """
    c = col_(c)
    digest = F.md5(c)
    wrapped = F.concat(F.lit("["), c, F.lit(',"'), digest, F.lit('"]'))
    arr = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"})
    return F.coalesce(
        F.ltrim(c).startswith("{") & (F.size(arr) == 2) & (F.get(arr, 1) == digest),
        F.lit(False),
    )


def candidate(text, mode: str) -> Column:
    """The substring a mode would try to parse (null when there is none)."""
    t = col_(text)
    if mode == "strict":
        return strip_ws(t)
    start = F.instr(t, "{")
    if mode == "outer":
        last = F.length(t) - F.instr(F.reverse(t), "}") + 1
        return F.when((start > 0) & (F.instr(t, "}") > 0) & (last > start), F.substring(t, start, last - start + 1))
    if mode == "balanced":
        # When the first '{' to the last '}' is already one valid object, it is
        # also the first balanced object, and the character scan is skipped.
        outer = candidate(t, "outer")
        rest = F.substring(t, start, 1 << 30)
        end = balanced_end(rest)
        return F.when(is_json_object(outer), outer).when((start > 0) & (end > 0), F.substring(rest, 1, end))
    raise ValueError(f"unknown extraction mode {mode!r}")


def balanced_end(text: Column) -> Column:
    """1-based position of the brace closing the object that starts the text,
    0 when it never closes.  A left fold over the characters tracks nesting
    depth, whether it is inside a string, and backslash escapes."""

    def state(depth, ins, esc, pos, end):
        return F.struct(
            depth.alias("depth"), ins.alias("ins"), esc.alias("esc"), pos.alias("pos"), end.alias("end")
        )

    T, Fa, zero = F.lit(True), F.lit(False), F.lit(0)

    def step(st, ch):
        d, p = st["depth"], st["pos"] + 1
        return (
            F.when(st["end"] > 0, st)
            .when(st["ins"] & st["esc"], state(d, T, Fa, p, zero))
            .when(st["ins"] & (ch == "\\"), state(d, T, T, p, zero))
            .when(st["ins"] & (ch == '"'), state(d, Fa, Fa, p, zero))
            .when(st["ins"], state(d, T, Fa, p, zero))
            .when(ch == '"', state(d, T, Fa, p, zero))
            .when(ch == "{", state(d + 1, Fa, Fa, p, zero))
            .when(ch == "}", state(d - 1, Fa, Fa, p, F.when(d - 1 == 0, p).otherwise(zero)))
            .otherwise(state(d, Fa, Fa, p, zero))
        )

    init = state(zero, Fa, Fa, zero, zero)
    return F.aggregate(F.split(text, "", -1), init, step, lambda st: st["end"])


def extract(text, mode: str) -> Column:
    """The extracted object text when the mode finds a valid object, else null."""
    cand = candidate(text, mode)
    return F.when(is_json_object(cand), cand)


def with_extract(df: DataFrame, text: Column, mode: Column | str, out: str) -> DataFrame:
    """Add ``out``: the object ``mode`` recovers from ``text`` (null when it
    finds none), with the mode given per row or as one name.

    The steps are separate projections, so Spark keeps each once per row
    instead of inlining them into every use: the first-brace-to-last-brace
    candidate and its validity, then the character scan only for balanced rows
    whose outer candidate is not already one object, then the final check."""
    m = F.lit(mode) if isinstance(mode, str) else mode
    outer, ok, start, end, cand = (f"_{out}_{k}" for k in ("outer", "ok", "start", "end", "cand"))
    d = df.withColumns({outer: candidate(text, "outer"), start: F.instr(text, "{")})
    d = d.withColumn(ok, F.when(m != "strict", is_json_object(F.col(outer))))
    scan = (m == "balanced") & ~F.col(ok) & (F.col(start) > 0)
    d = d.withColumn(end, F.when(scan, balanced_end(F.substring(text, F.col(start), 1 << 30))))
    d = d.withColumn(cand, F.when(m == "strict", strip_ws(text)).when(m == "outer", F.col(outer)).when(
        m == "balanced",
        F.when(F.col(ok), F.col(outer)).when(F.col(end) > 0, F.substring(text, F.col(start), F.col(end))),
    ))
    known = (m == "outer") | ((m == "balanced") & F.col(ok))
    valid = F.when(known, F.col(ok)).otherwise(is_json_object(F.col(cand)))
    return d.withColumn(out, F.when(valid, F.col(cand))).drop(outer, ok, start, end, cand)


def with_extracts(df: DataFrame, text: Column, outs: dict[str, str]) -> DataFrame:
    """Add one column per mode (``outs`` maps a mode to its column name), each
    the object that mode recovers from ``text``.  The modes share the staged
    steps of ``with_extract``: the outer candidate is checked once and the
    character scan runs only when it is not already one object."""
    outer, ok, start, end, strict, bal = ("_modes_outer", "_modes_ok", "_modes_start", "_modes_end",
                                          "_modes_strict", "_modes_bal")
    d = df.withColumns({outer: candidate(text, "outer"), start: F.instr(text, "{"), strict: strip_ws(text)})
    d = d.withColumn(ok, is_json_object(F.col(outer)))
    d = d.withColumn(end, F.when(~F.col(ok) & (F.col(start) > 0), balanced_end(F.substring(text, F.col(start), 1 << 30))))
    d = d.withColumn(bal, F.when(F.col(end) > 0, F.substring(text, F.col(start), F.col(end))))
    found = {
        "strict": F.when(is_json_object(F.col(strict)), F.col(strict)),
        "outer": F.when(F.col(ok), F.col(outer)),
        "balanced": F.when(F.col(ok), F.col(outer)).when(is_json_object(F.col(bal)), F.col(bal)),
    }
    return d.withColumns({name: found[m] for m, name in outs.items()}).drop(outer, ok, start, end, strict, bal)
