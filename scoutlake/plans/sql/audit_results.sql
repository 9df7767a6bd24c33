-- One row per (successful attempt, broken answer rule).
WITH r AS (SELECT seq, rcid, coalesce(findings, []) AS f, genai_adoption_found AS a, no_finding_reason AS reason, findings_count
           FROM research_log WHERE (error IS NULL OR error = '')),
c AS (SELECT seq, rcid, [
  CASE WHEN len(f) > 0 AND NOT list_bool_and(list_transform(f, lambda x, i: coalesce(x.finding_id = i, false))) THEN 'finding_ids' END,
  CASE WHEN list_bool_or(list_transform(f, lambda x: x.source_url IS NULL OR regexp_matches(x.source_url, '^\s*$'))) THEN 'source_url' END,
  CASE WHEN list_bool_or(list_transform(f, lambda x: x.business_function IS NULL OR x.business_function NOT IN
       ('Engineering', 'Marketing', 'Product & Design', 'HR', 'Sales', 'Operations', 'Customer Service', 'Finance & Accounting', 'Other')))
       THEN 'business_function' END,
  CASE WHEN a IS TRUE AND len(f) = 0 THEN 'adopted_without_findings' END,
  CASE WHEN a IS NOT TRUE AND len(f) > 0 THEN 'findings_without_adoption' END,
  CASE WHEN a IS TRUE AND NOT (reason IS NULL OR regexp_matches(reason, '^\s*$')) THEN 'reason_when_adopted' END,
  CASE WHEN a IS FALSE AND (reason IS NULL OR regexp_matches(reason, '^\s*$')) THEN 'missing_reason' END,
  CASE WHEN NOT (reason IS NULL OR regexp_matches(reason, '^\s*$')) AND reason NOT IN
       ('limited_online_presence', 'has_presence_no_evidence', 'insufficient_information', 'no_evidence') THEN 'reason_vocabulary' END,
  CASE WHEN findings_count IS DISTINCT FROM len(f) THEN 'count_mismatch' END] AS rules FROM r)
SELECT seq, rcid, rule FROM (SELECT seq, rcid, unnest(rules) AS rule FROM c) t WHERE rule IS NOT NULL
