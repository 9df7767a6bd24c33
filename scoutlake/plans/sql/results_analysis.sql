-- Statistics overall, per preset and per preset and priority.
WITH r AS (SELECT *, (error IS NULL OR error = '') AS ok FROM research_log),
g AS (
  SELECT 'all' AS grp, * FROM r UNION ALL
  SELECT preset, * FROM r UNION ALL
  SELECT preset || '/p' || CAST(coalesce(priority, 0) AS VARCHAR), * FROM r),
a AS (
  SELECT grp, count(*) AS cnt, count(*) FILTER (WHERE NOT ok) AS errors, count(*) FILTER (WHERE ok) AS okn,
    count(*) FILTER (WHERE ok AND genai_adoption_found) AS adoption_found,
    coalesce(sum(findings_count) FILTER (WHERE ok), 0) AS total_findings,
    avg(cost_usd) FILTER (WHERE ok) AS cavg, quantile_cont(cost_usd, 0.5) FILTER (WHERE ok) AS cmed,
    min(cost_usd) FILTER (WHERE ok) AS cmin, max(cost_usd) FILTER (WHERE ok) AS cmax,
    stddev_samp(cost_usd) FILTER (WHERE ok) AS csd, sum(cost_usd) FILTER (WHERE ok) AS ctot,
    avg(duration_seconds) FILTER (WHERE ok) AS davg
  FROM g GROUP BY grp)
SELECT grp AS "group", cnt AS count, errors, round(CASE WHEN cnt = 0 THEN 0 ELSE errors / cnt END, 4) AS error_rate,
  adoption_found, round(CASE WHEN okn = 0 THEN 0 ELSE adoption_found / okn END, 4) AS adoption_rate,
  CAST(total_findings AS BIGINT) AS total_findings, round(CASE WHEN okn = 0 THEN 0 ELSE total_findings / okn END, 3) AS avg_findings,
  CAST(coalesce(round(cavg, 6), 0) AS DOUBLE) AS cost_avg, CAST(coalesce(round(cmed, 6), 0) AS DOUBLE) AS cost_median,
  CAST(coalesce(round(cmin, 6), 0) AS DOUBLE) AS cost_min, CAST(coalesce(round(cmax, 6), 0) AS DOUBLE) AS cost_max,
  coalesce(round(csd, 6), 0.0) AS cost_stdev, CAST(coalesce(round(ctot, 4), 0) AS DOUBLE) AS cost_total,
  coalesce(round(davg, 2), 0.0) AS duration_avg
FROM a
