-- Candidates with metadata and their queue rank.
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
  FROM qual q JOIN company c ON q.rcid = c.k)
SELECT rcid, name, homepage_url, short_description, research_priority_score, online_presence_score, category_list,
  row_number() OVER (ORDER BY research_priority_score DESC, rcid) AS queue_rank
FROM cand
