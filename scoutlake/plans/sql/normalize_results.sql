-- Attempts of both layouts in one layout.
SELECT seq, coalesce(rcid, 0) AS rcid, company_name AS name,
  CASE WHEN preset IS NULL OR preset = '' THEN 'unknown' ELSE preset END AS preset,
  coalesce(priority, 0) AS priority, coalesce(genai_adoption_found, false) AS adopted,
  CAST(coalesce(len(findings), 0) AS INTEGER) AS findings, cost_usd AS cost, (error IS NULL OR error = '') AS ok,
  CASE WHEN run_id IS NULL THEN 'experiment' ELSE 'production' END AS layout
FROM research_log
