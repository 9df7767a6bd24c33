-- Dry run for preset 'deep': sampled, done, remaining, estimated cost.
WITH company AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
      SELECT *, TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k FROM companies WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')) t
    WHERE k IS NOT NULL) u WHERE rn = 1),
qual AS (
  SELECT * FROM (
    SELECT rcid, seq, research_priority_score, online_presence_score,
           row_number() OVER (PARTITION BY rcid ORDER BY seq DESC) AS rn
    FROM score_log WHERE research_priority_score >= 4) t WHERE rn = 1),
cand AS (
  SELECT q.rcid, c.name, c.homepage_url, c.short_description, c.category_list, q.research_priority_score,
         coalesce(q.online_presence_score, 0) AS online_presence_score
  FROM qual q JOIN company c ON q.rcid = c.k),
s AS (SELECT * FROM (SELECT rcid, research_priority_score AS priority,
  row_number() OVER (PARTITION BY research_priority_score ORDER BY md5('2026:' || CAST(rcid AS VARCHAR)), rcid) AS r
  FROM cand WHERE research_priority_score IN (4, 5)) t WHERE r <= 50),
d AS (SELECT DISTINCT rcid FROM research_log WHERE preset = 'deep' AND (error IS NULL OR error = '')),
a AS (SELECT priority, count(*) AS sampled, count(d.rcid) AS done FROM s LEFT JOIN d ON s.rcid = d.rcid GROUP BY priority)
SELECT priority, sampled, done, sampled - done AS remaining,
  CAST((sampled - done) * (SELECT unit_cost_usd FROM presets WHERE preset = 'deep' LIMIT 1) AS DECIMAL(28, 8)) AS est_cost
FROM a
