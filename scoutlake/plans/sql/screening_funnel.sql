-- Distinct companies at each step from listing to adoption.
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
st AS (
  SELECT 'listed' AS stage, 1 AS stage_order, count(DISTINCT TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT)) AS companies FROM companies WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
  UNION ALL SELECT 'searched', 2, count(DISTINCT rcid) FROM search_log WHERE (search.error IS NULL OR search.error = '')
  UNION ALL SELECT 'scored', 3, count(DISTINCT rcid) FROM score_log WHERE (error IS NULL OR error = '')
  UNION ALL SELECT 'candidate', 4, count(DISTINCT rcid) FROM cand
  UNION ALL SELECT 'researched', 5, count(DISTINCT rcid) FROM research_log WHERE (error IS NULL OR error = '')
  UNION ALL SELECT 'adopter', 6, count(DISTINCT rcid) FROM research_log WHERE (error IS NULL OR error = '') AND genai_adoption_found)
SELECT stage, stage_order, companies,
  CASE WHEN (SELECT companies FROM st WHERE stage = 'listed') = 0 THEN 0.0
       ELSE 100.0 * companies / (SELECT companies FROM st WHERE stage = 'listed') END AS pct_of_listed
FROM st
