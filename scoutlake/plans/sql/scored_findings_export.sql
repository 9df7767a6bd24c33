-- Findings of tiered runs: per run and company the walk along the tiers, then its last answer's findings.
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
ans AS (SELECT w.*, a.started_at, a.obj, from_json(a.obj, '{"findings": ["JSON"], "no_finding_reason": "VARCHAR"}') AS j FROM walk w LEFT JOIN a ON a.call_id = w.answer_id),
f AS (
  SELECT run_id, rcid, stage, cost, started_at, unnest(range(1, len(j.findings) + 1)) AS pos, unnest(j.findings) AS x, NULL AS reason FROM ans WHERE len(j.findings) > 0
  UNION ALL
  SELECT run_id, rcid, stage, cost, started_at, 1, NULL, CASE WHEN trim(coalesce(j.no_finding_reason, '')) = '' THEN 'no_evidence' ELSE j.no_finding_reason END
  FROM ans WHERE coalesce(len(j.findings), 0) = 0),
company AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
    SELECT *, TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k FROM companies
    WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')) t WHERE k IS NOT NULL) WHERE rn = 1),
score AS (SELECT rcid, arg_max(struct_pack(v := online_presence_score), seq).v AS v FROM score_log GROUP BY rcid),
site AS (SELECT rcid, arg_max(struct_pack(v := website_check.is_alive), seq).v AS v FROM search_log GROUP BY rcid)
SELECT f.run_id, f.rcid AS company_id, c.name AS company_name, c.homepage_url, c.category_groups_list AS industry,
  CASE WHEN regexp_matches(substring(c.founded_date, 1, 4), '^[0-9]{4}$') THEN CAST(substring(c.founded_date, 1, 4) AS INTEGER) END AS founded_year,
  f.stage AS research_stage_reached, score.v AS online_presence_score, site.v AS website_alive,
  CAST(f.cost AS DECIMAL(28,8)) AS research_cost_usd, f.started_at AS researched_at, CAST(f.pos AS INTEGER) AS finding_id, f.x IS NOT NULL AS genai_adoption_found,
  coalesce(CASE WHEN json_type(f.x, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(f.x, '$.confidence') AS DOUBLE) END, 0.0) AS adoption_confidence,
  json_extract_string(f.x, '$.AI_tool_used') AS AI_tool_used, json_extract_string(f.x, '$.use_case') AS use_case,
  json_extract_string(f.x, '$.business_function') AS business_function, json_extract_string(f.x, '$.evidence_summary') AS evidence_summary,
  json_extract_string(f.x, '$.source_url') AS source_url, json_extract_string(f.x, '$.source_type') AS source_type, f.reason AS no_finding_reason
FROM f LEFT JOIN company c ON c.k = f.rcid LEFT JOIN score ON score.rcid = f.rcid LEFT JOIN site ON site.rcid = f.rcid
