-- Per preset and priority plus a grand total.
WITH r AS (SELECT *, (error IS NULL OR error = '') AS ok FROM research_log),
a AS (SELECT preset, priority, GROUPING(preset, priority) AS gid, count(*) AS rows, count(*) FILTER (WHERE NOT ok) AS errors,
  count(*) FILTER (WHERE ok) AS okn, coalesce(sum(cost_usd), 0) AS ctot, count(cost_usd) AS ncost,
  count(*) FILTER (WHERE ok AND genai_adoption_found) AS adopters,
  coalesce(sum(findings_count) FILTER (WHERE ok), 0) AS findings,
  avg(duration_seconds) AS dmean, min(duration_seconds) AS dmin, max(duration_seconds) AS dmax
  FROM r GROUP BY GROUPING SETS ((preset, priority), ())),
m AS (SELECT *, CASE WHEN gid > 0 THEN (CASE WHEN okn = 0 THEN 0.0 ELSE CAST(ctot AS DOUBLE) / okn END)
                     ELSE (CASE WHEN ncost = 0 THEN 0.0 ELSE CAST(ctot AS DOUBLE) / ncost END) END AS cost_mean FROM a)
SELECT preset, priority, rows, errors, CAST(ctot AS DOUBLE) AS cost_total, cost_mean, adopters,
  CASE WHEN okn = 0 THEN 0.0 ELSE 100.0 * adopters / okn END AS adoption_rate, CAST(findings AS BIGINT) AS findings,
  coalesce(dmean, 0.0) AS duration_mean, coalesce(dmin, 0.0) AS duration_min, coalesce(dmax, 0.0) AS duration_max,
  CASE WHEN gid > 0 AND cost_mean > 0 THEN CAST(floor(4000 / cost_mean) AS BIGINT) END AS affordable
FROM m
