-- Ten examples: per company the ok attempt with most findings, its first finding.
WITH r AS (SELECT rcid, seq, preset, len(findings) AS n, findings[1] AS f FROM research_log WHERE (error IS NULL OR error = '') AND len(findings) > 0),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rcid ORDER BY n DESC, seq) AS rn FROM r) t WHERE rn = 1),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY n DESC, seq) AS INTEGER) AS review_rank FROM b)
SELECT review_rank, seq, rcid, preset, CAST(n AS INTEGER) AS findings, f.AI_tool_used AS AI_tool_used,
       f.evidence_description AS evidence_description
FROM k WHERE review_rank <= 10
