-- Qualifying scored keys without company metadata.
WITH company AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
      SELECT *, TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k FROM companies WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')) t
    WHERE k IS NOT NULL) u WHERE rn = 1), qual AS (
  SELECT * FROM (
    SELECT rcid, seq, research_priority_score, online_presence_score,
           row_number() OVER (PARTITION BY rcid ORDER BY seq DESC) AS rn
    FROM score_log WHERE research_priority_score >= 4) t WHERE rn = 1)
SELECT rcid, research_priority_score AS last_score FROM qual
WHERE rcid NOT IN (SELECT k FROM company)
