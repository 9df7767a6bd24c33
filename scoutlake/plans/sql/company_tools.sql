-- Tools named per company over all delivered findings.
WITH c AS (SELECT *, (error IS NULL OR error = '') AND coalesce(http_status, 0) < 400 AS answered,
                  CASE WHEN coalesce(json_valid(body), false) THEN json_extract_string(body, '$.choices[0].message.content') END AS t
           FROM tier_calls),
o AS (SELECT *, CASE WHEN instr(t, '{') > 0 AND length(t) - instr(reverse(t), '}') + 1 > instr(t, '{')
       THEN substring(t, instr(t, '{'), length(t) - instr(reverse(t), '}') + 1 - instr(t, '{') + 1) END AS cand FROM c),
a AS (SELECT run_id, rcid, preset, call_id, started_at, CASE WHEN coalesce(json_valid(cand), false) THEN cand END AS obj,
             coalesce(CASE WHEN coalesce(json_valid(cand), false) THEN json_extract_string(cand, '$.recommend_escalation') END = 'true', false) AS esc
      FROM o WHERE answered),
q AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, rcid, preset ORDER BY call_id DESC) AS rn FROM a) WHERE rn = 1),
entry AS (SELECT DISTINCT run_id, rcid FROM tier_queue WHERE rcid IN (SELECT rcid FROM score_log WHERE research_priority_score >= 3)),
walk AS (
  SELECT e.run_id, e.rcid, CASE WHEN z.call_id IS NOT NULL THEN '3' WHEN y.call_id IS NOT NULL THEN '2B' WHEN x.call_id IS NOT NULL THEN '2A' ELSE '1' END AS stage,
         coalesce(z.call_id, y.call_id, x.call_id) AS answer_id,
         coalesce((SELECT sum(cost_usd) FROM tier_calls t WHERE t.run_id = e.run_id AND t.rcid = e.rcid), 0) AS cost
  FROM entry e
  LEFT JOIN q x ON x.run_id = e.run_id AND x.rcid = e.rcid AND x.preset = 'tier-quick'
  LEFT JOIN q y ON y.run_id = e.run_id AND y.rcid = e.rcid AND y.preset = 'tier-deeper' AND x.esc AND y.call_id > x.call_id
  LEFT JOIN q z ON z.run_id = e.run_id AND z.rcid = e.rcid AND z.preset = 'tier-full' AND y.esc AND z.call_id > y.call_id),
ans AS (
  SELECT w.rcid, a.call_id, from_json(a.obj, '{"findings": ["JSON"]}').findings AS findings,
         list_transform(coalesce(from_json((SELECT body FROM tier_calls t WHERE t.call_id = a.call_id), '{"citations": ["JSON"]}').citations, []),
           lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.url') ELSE json_extract_string(e, '$') END) AS cites
  FROM walk w JOIN a ON a.call_id = w.answer_id WHERE a.obj IS NOT NULL),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rcid, preset ORDER BY (error IS NULL OR error = '') DESC, seq DESC) AS rn FROM research_log) WHERE rn = 1),
found AS (
  SELECT 'research' AS origin, seq AS row_id, unnest(range(1, len(findings) + 1)) AS pos, rcid, citations AS cites,
         unnest(findings).source_url AS url, unnest(findings).AI_tool_used AS tool, unnest(findings).business_function AS fn FROM best
  UNION ALL
  SELECT 'tier', call_id, pos, rcid, cites, json_extract_string(x, '$.source_url'), json_extract_string(x, '$.AI_tool_used'), json_extract_string(x, '$.business_function')
  FROM (SELECT call_id, rcid, cites, unnest(range(1, len(findings) + 1)) AS pos, unnest(findings) AS x FROM ans)),
checked AS (SELECT * REPLACE (nullif(trim(url), '') AS url), CASE WHEN nullif(trim(url), '') IS NULL THEN 'missing'
    WHEN coalesce(list_contains(list_transform(cites, lambda e: trim(e)), trim(url)), false) THEN 'cited' ELSE 'uncited' END AS status FROM found)
, named AS (
  SELECT DISTINCT origin, row_id, pos, rcid, trim(t) AS tool, status, trim(fn) AS fn,
    regexp_extract(regexp_replace(lower(url), '^https?://', ''), '^[^/:?#]*') AS h
  FROM (SELECT *, unnest(string_split(lower(tool), ',')) AS t FROM checked) WHERE trim(t) <> '')
SELECT rcid, tool, count(*) AS findings, count(*) FILTER (status = 'cited') AS cited,
  count(DISTINCT regexp_replace(h, '^www\.', '')) FILTER (status = 'cited' AND contains(regexp_replace(h, '^www\.', ''), '.')) AS hosts,
  coalesce(list_sort(list(DISTINCT fn) FILTER (fn <> '')), []) AS functions
FROM named GROUP BY rcid, tool
