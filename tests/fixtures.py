"""Small hand-built tables for worked examples.  All rows are made up for the
tests."""

from __future__ import annotations

from decimal import Decimal

from scoutlake import schemas


def research_rows(spark, rows):
    """rows: dicts with any research_log fields; the rest are null."""
    names = schemas.RESEARCH_LOG.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schemas.RESEARCH_LOG)


def finding(i, tool="T", fn="Engineering", url="https://x.test/a"):
    return {"finding_id": i, "AI_tool_used": tool, "use_case": "u", "business_function": fn,
            "evidence_description": f"e{i}", "source_url": url, "source_type": "blog"}


def worked_log(spark, run_id="r1"):
    """An attempt log whose rows separate the three statistics definitions."""
    spec = [
        # seq, rcid, preset, priority, error, adopted, n findings, cost, seconds
        (1, 1, "a", 5, "timeout", None, 0, None, 300.0),
        (2, 1, "a", 5, None, True, 2, "0.30", 40.0),
        (3, 2, "a", 5, None, False, 0, "0.20", 30.0),
        (4, 2, "a", 5, "bad JSON", None, 0, "0.50", 50.0),
        (5, 3, "a", 4, None, True, 1, None, 20.0),
        (6, 3, "a", 4, "", True, 3, "0.40", 60.0),
        (7, 4, "a", 4, "HTTP 500", None, 0, None, 10.0),
        (8, 1, "b", 5, None, True, 3, "0.90", 50.0),
    ]
    rows = []
    for seq, rcid, preset, prio, err, adopted, n, cost, secs in spec:
        rows.append({
            "seq": seq, "rcid": rcid, "preset": preset, "priority": prio, "error": err, "run_id": run_id,
            "genai_adoption_found": adopted, "findings_count": n,
            "findings": [finding(i + 1, tool=f"tool{seq}") for i in range(n)],
            "cost_usd": Decimal(cost) if cost else None, "duration_seconds": secs,
            "company_name": f"c{rcid}", "timestamp": f"2025-09-01T00:00:{seq:02d}+00:00",
        })
    return research_rows(spark, rows)
