-- Trailing-minute call counts, gaps and breaches per service (limit 5).
WITH c AS (SELECT call_id, service, epoch_us(started_at) AS t FROM provider_calls)
SELECT call_id, service,
  count(*) OVER (PARTITION BY service ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS in_window,
  (t - lag(t) OVER (PARTITION BY service ORDER BY t, call_id)) / 1e6 AS gap_s,
  count(*) OVER (PARTITION BY service ORDER BY t RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) > 5 AS breach
FROM c
