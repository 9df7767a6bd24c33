-- Experiment attempts (no run id), one row per finding.
WITH x AS (SELECT * FROM research_log WHERE run_id IS NULL),
exploded AS (
  SELECT seq, rcid AS company_id, company_name, homepage_url, short_description, priority AS research_priority_score, preset, genai_adoption_found, no_finding_reason, findings_count AS finding_count, cost_usd, input_tokens, output_tokens, total_tokens, search_results_count, response_id, response_status, error, CAST(pos AS INTEGER) AS finding_pos, findings[pos] AS f
  FROM (SELECT *, unnest(range(1, len(findings) + 1)) AS pos FROM x WHERE len(findings) > 0) t
  UNION ALL
  SELECT seq, rcid AS company_id, company_name, homepage_url, short_description, priority AS research_priority_score, preset, genai_adoption_found, no_finding_reason, findings_count AS finding_count, cost_usd, input_tokens, output_tokens, total_tokens, search_results_count, response_id, response_status, error, 0 AS finding_pos, NULL AS f FROM x WHERE findings IS NULL OR len(findings) = 0)
SELECT seq, finding_pos, company_id, company_name, homepage_url, short_description, research_priority_score, preset,
  genai_adoption_found, no_finding_reason, finding_count, f.finding_id AS finding_id, f.AI_tool_used AS AI_tool_used, f.use_case AS use_case, f.business_function AS business_function, f.evidence_description AS evidence_description, f.source_url AS source_url, f.source_type AS source_type, cost_usd, input_tokens, output_tokens, total_tokens, search_results_count, response_id, response_status, error FROM exploded
