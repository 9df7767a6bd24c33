-- Findings numbered from one, adoption from their presence.
WITH exploded AS (
  SELECT seq, no_finding_reason, CAST(pos AS INTEGER) AS finding_pos, findings[pos] AS f
  FROM (SELECT *, unnest(range(1, len(findings) + 1)) AS pos FROM research_log WHERE len(findings) > 0) t
  UNION ALL
  SELECT seq, no_finding_reason, 0 AS finding_pos, NULL AS f FROM research_log WHERE findings IS NULL OR len(findings) = 0)
SELECT seq, CASE WHEN finding_pos = 0 THEN 1 ELSE finding_pos END AS finding_number, finding_pos > 0 AS adopted,
  f.AI_tool_used AS tool, f.evidence_description AS evidence, 0.0 AS confidence,
  CASE WHEN finding_pos > 0 THEN NULL
       WHEN no_finding_reason IS NULL OR regexp_matches(no_finding_reason, '^\s*$') THEN 'no_evidence'
       ELSE no_finding_reason END AS reason
FROM exploded
