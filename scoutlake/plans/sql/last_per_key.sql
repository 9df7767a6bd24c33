-- The last score row per (rcid, tag).
SELECT rcid, tag, seq, research_priority_score, error FROM (
  SELECT *, row_number() OVER (PARTITION BY rcid, tag ORDER BY seq DESC) AS rn FROM score_log) t
WHERE rn = 1
