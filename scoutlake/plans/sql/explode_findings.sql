-- One row per finding of every attempt, a placeholder for none.
WITH exploded AS (
  SELECT seq, rcid, preset, CAST(pos AS INTEGER) AS finding_pos, findings[pos] AS f
  FROM (SELECT *, unnest(range(1, len(findings) + 1)) AS pos FROM research_log WHERE len(findings) > 0) t
  UNION ALL
  SELECT seq, rcid, preset, 0 AS finding_pos, NULL AS f FROM research_log WHERE findings IS NULL OR len(findings) = 0)
SELECT seq, finding_pos, rcid, preset, f.finding_id AS finding_id, f.AI_tool_used AS AI_tool_used,
       f.business_function AS business_function, f.source_url AS source_url
FROM exploded
