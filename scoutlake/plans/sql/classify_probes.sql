-- Site probes labelled alive or dead.
SELECT call_id, coalesce(http_status >= 200 AND http_status < 400, false) AS alive, http_status AS status_code,
  CASE WHEN http_status IS NOT NULL THEN NULL
       WHEN lower(error) LIKE '%timeout%' OR lower(error) LIKE '%timed out%' THEN 'Timeout'
       WHEN lower(error) LIKE '%dns%' OR lower(error) LIKE '%name resolution%' THEN 'DNS lookup failed'
       WHEN lower(error) LIKE '%refused%' THEN 'Connection refused'
       WHEN lower(error) LIKE '%redirect%' THEN 'Too many redirects'
       WHEN lower(error) LIKE '%connect%' THEN 'Connection failed'
       ELSE substring(error, 1, 100) END AS error
FROM provider_calls WHERE service = 'site'
