-- One row per run with parameters and attempt totals.
WITH r AS (SELECT *, (error IS NULL OR error = '') AS ok, (CASE WHEN regexp_matches(trim(timestamp), '(Z|[+-][0-9][0-9]:[0-9][0-9])$') THEN TRY_CAST(trim(timestamp) AS TIMESTAMPTZ)
      ELSE timezone('UTC', TRY_CAST(trim(timestamp) AS TIMESTAMP)) END) AS ts FROM research_log WHERE run_id IS NOT NULL),
t AS (SELECT run_id, count(*) AS processed, count(*) FILTER (WHERE ok) AS successful, count(*) FILTER (WHERE NOT ok) AS errors,
  count(*) FILTER (WHERE ok AND genai_adoption_found) AS adopters, coalesce(sum(findings_count) FILTER (WHERE ok), 0) AS findings,
  coalesce(sum(cost_usd) FILTER (WHERE ok), 0) AS cost_total, min(ts) AS first_attempt FROM r GROUP BY run_id)
SELECT p.run_id, p.mode, p.preset, p.per_priority, p.cap_usd, p.started_at,
  coalesce(t.processed, 0) AS processed, coalesce(t.successful, 0) AS successful, coalesce(t.errors, 0) AS errors,
  coalesce(t.adopters, 0) AS adopters, CAST(coalesce(t.findings, 0) AS BIGINT) AS findings,
  CAST(coalesce(t.cost_total, 0) AS DECIMAL(28, 8)) AS cost_total, t.first_attempt
FROM run_params p LEFT JOIN t ON p.run_id = t.run_id
