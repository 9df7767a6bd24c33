-- Peak load per service and calls beyond the limits per minute and per second.
WITH lim(service, per_minute) AS (VALUES ('search', 950), ('score', 28500), ('research', 150), ('tier', 60)),
c AS (
  SELECT service, epoch_us(started_at) AS t,
         count(*) OVER (PARTITION BY service ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n,
         t - lag(t) OVER (PARTITION BY service ORDER BY t, call_id) AS gap
  FROM provider_calls)
SELECT service, count(*) AS calls, max(n) AS peak_minute,
       CASE WHEN max(per_minute) IS NOT NULL THEN count(*) FILTER (n > per_minute) END AS over_minute,
       CASE WHEN service = 'research' THEN count(*) FILTER (gap * 3 < 1000000) END AS too_close
FROM c LEFT JOIN lim USING (service) GROUP BY service
