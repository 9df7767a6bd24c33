-- How many companies the budget covers per preset.
WITH c AS (SELECT preset, cost_usd FROM research_log WHERE (error IS NULL OR error = '') AND cost_usd IS NOT NULL),
a AS (SELECT preset, avg(cost_usd) AS m, quantile_cont(cost_usd, 0.5) AS med FROM c GROUP BY preset HAVING avg(cost_usd) > 0),
v AS (SELECT *, m * 4400 AS p5, m * 9400 AS pall,
  CASE WHEN m * 9400 <= 4000 THEN 'full' WHEN m * 4400 <= 4000 THEN 'p5_plus' ELSE 'insufficient' END AS verdict FROM a)
SELECT preset, CAST(m AS DOUBLE) AS cost_mean, CAST(floor(4000 / m) AS BIGINT) AS by_mean,
  CASE WHEN med <> 0 THEN CAST(floor(4000 / med) AS BIGINT) END AS by_median,
  CAST(p5 AS DOUBLE) AS cost_p5, CAST(pall AS DOUBLE) AS cost_all, verdict,
  CASE WHEN verdict = 'p5_plus' THEN CAST(floor((4000 - p5) / m) AS BIGINT) END AS extra_p4
FROM v
