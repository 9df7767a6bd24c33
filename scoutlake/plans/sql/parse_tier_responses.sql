-- Recorded tier responses: outer-mode answer, findings, confidence, escalation, citations, tokens.
WITH c AS (SELECT call_id, body, CASE WHEN coalesce(json_valid(body), false) THEN json_extract_string(body, '$.choices[0].message.content') END AS t
           FROM provider_calls WHERE service = 'tier'),
o AS (SELECT *, CASE WHEN instr(t, '{') > 0 AND instr(t, '}') > 0 AND length(t) - instr(reverse(t), '}') + 1 > instr(t, '{')
       THEN substring(t, instr(t, '{'), length(t) - instr(reverse(t), '}') + 1 - instr(t, '{') + 1) END AS cand FROM c),
v AS (SELECT *, CASE WHEN coalesce(json_valid(cand), false) AND starts_with(ltrim(cand), '{') THEN cand END AS obj FROM o),
j AS (SELECT *, from_json(obj, '{"findings": [{"confidence": "DOUBLE"}], "recommend_escalation": "BOOLEAN"}') AS a,
  CASE WHEN coalesce(json_valid(body), false) THEN from_json(body, '{"citations": ["JSON"], "usage": {"total_tokens": "BIGINT"}}') END AS env FROM v)
SELECT call_id, obj IS NOT NULL AS parse_ok,
  CASE WHEN obj IS NULL THEN 0 ELSE CAST(coalesce(len(a.findings), 0) AS INTEGER) END AS n_findings,
  CASE WHEN obj IS NULL THEN 0.0 ELSE coalesce(list_max(list_transform(a.findings, lambda x: coalesce(x.confidence, 0.0))), 0.0) END AS max_confidence,
  coalesce(a.recommend_escalation, false) AS escalate,
  coalesce(list_transform(env.citations, lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN json_extract_string(e, '$.url')
                                                        ELSE json_extract_string(e, '$') END), []) AS citation_urls,
  env.usage.total_tokens AS total_tokens
FROM j
