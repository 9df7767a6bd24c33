-- Earliest starts of the open calls in rank order, each found from the calls before it.
WITH RECURSIVE company AS (SELECT DISTINCT TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS rcid FROM companies
    WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')),
cand AS (SELECT rcid, arg_max(research_priority_score, seq) AS p FROM score_log WHERE research_priority_score >= 4 AND rcid IN (SELECT rcid FROM company) GROUP BY rcid),
call AS (
  SELECT 'search' AS service, rcid, '' AS preset, row_number() OVER (ORDER BY rcid) AS n FROM company
  WHERE rcid IS NOT NULL AND rcid NOT IN (SELECT rcid FROM search_log)
  UNION ALL SELECT 'score', rcid, '', row_number() OVER (ORDER BY rcid) FROM (SELECT DISTINCT rcid FROM search_log WHERE search.error IS NULL OR search.error = '')
  WHERE rcid NOT IN (SELECT rcid FROM score_log WHERE tag = 'v1')
  UNION ALL SELECT 'research', rcid, preset, row_number() OVER (ORDER BY p DESC, rcid, preset) FROM cand, (SELECT DISTINCT preset FROM presets) q
  WHERE preset NOT IN ('tier-quick', 'tier-deeper', 'tier-full') AND NOT EXISTS (
    SELECT 1 FROM research_log l WHERE l.rcid = cand.rcid AND l.preset = q.preset AND (l.error IS NULL OR l.error = ''))),
lim AS (SELECT * FROM (VALUES ('search', 950, 0.0), ('score', 28500, 0.0), ('research', 150, 1 / 3.0)) t(service, per_minute, gap)),
-- Each start: the gap after the call before, and a minute after the call that many places before.
starts AS (
  SELECT service, 1 AS n, [0.0::DOUBLE] AS s FROM lim
  UNION ALL
  SELECT service, n + 1, list_append(s, greatest(s[n] + gap, CASE WHEN n + 1 > per_minute THEN s[n + 1 - per_minute] + 60 ELSE 0 END))
  FROM starts JOIN lim USING (service) WHERE n < (SELECT count(*) FROM call c WHERE c.service = starts.service)),
last AS (SELECT service, arg_max(s, n) AS s FROM starts GROUP BY service)
SELECT service, rcid, preset, n AS call_rank, last.s[n] AS start_s FROM call JOIN last USING (service)
