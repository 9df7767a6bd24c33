-- Failed calls labelled with kind, delay and fatality.
WITH f AS (SELECT *,
  CASE WHEN http_status = 429 THEN 'quota'
       WHEN http_status IN (500, 502, 503, 504) OR starts_with(lower(coalesce(error, '')), 'timeout')
         OR starts_with(lower(coalesce(error, '')), 'connect_error') OR starts_with(lower(coalesce(error, '')), 'protocol_error') THEN 'transient'
       ELSE 'permanent' END AS kind,
  service IN ('research', 'tier') AND coalesce(http_status IN (401, 403), false) AS deep_auth
  FROM provider_calls WHERE error IS NOT NULL OR http_status >= 400),
b AS (SELECT *, CASE WHEN deep_auth THEN 30 WHEN service IN ('research', 'tier') THEN 5
                     WHEN service IN ('site', 'search', 'score') THEN 1 END AS base_s FROM f)
SELECT call_id, service, kind, CAST(base_s AS INTEGER) AS base_s,
  CASE WHEN (kind <> 'permanent' OR deep_auth) AND attempt < 3 THEN base_s * pow(2, attempt) END AS next_delay_s,
  deep_auth AND attempt >= 3 AS fatal
FROM b
