-- Run report per priority and overall.
WITH r AS (SELECT *, (error IS NULL OR error = '') AS ok FROM research_log),
g AS (SELECT 'all' AS grp, * FROM r UNION ALL SELECT coalesce(CAST(priority AS VARCHAR), 'none'), * FROM r),
a AS (SELECT grp, count(*) AS processed, count(*) FILTER (WHERE ok) AS successful, count(*) FILTER (WHERE NOT ok) AS errors,
  count(*) FILTER (WHERE ok AND genai_adoption_found) AS adopters,
  count(*) FILTER (WHERE ok AND genai_adoption_found = false) AS non_adopters,
  coalesce(sum(findings_count) FILTER (WHERE ok), 0) AS findings,
  coalesce(sum(coalesce(cost_usd, 0)) FILTER (WHERE ok), 0) AS ctot,
  min(coalesce(cost_usd, 0)) FILTER (WHERE ok) AS cmin, max(coalesce(cost_usd, 0)) FILTER (WHERE ok) AS cmax,
  avg(duration_seconds) AS dmean
  FROM g GROUP BY grp)
SELECT grp AS "group", processed, successful, errors, adopters, non_adopters, CAST(findings AS BIGINT) AS findings,
  CAST(round(ctot, 4) AS DOUBLE) AS cost_total,
  CAST(CASE WHEN successful = 0 THEN 0 ELSE round(ctot / successful, 4) END AS DOUBLE) AS cost_mean,
  CAST(coalesce(round(cmin, 4), 0) AS DOUBLE) AS cost_min, CAST(coalesce(round(cmax, 4), 0) AS DOUBLE) AS cost_max,
  round(CASE WHEN processed = 0 THEN 0 ELSE 100.0 * findings / processed END, 1) AS hit_rate,
  coalesce(round(dmean, 1), 0.0) AS duration_mean
FROM a
