-- Homepage probes of valid companies from recorded site calls.
WITH valid_rows AS (
  SELECT *, len(rs) = 0 AS valid FROM (
    SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false) THEN 'bad rcid' END,
      CASE WHEN cb_url IS NULL OR regexp_matches(cb_url, '^\s*$')
             OR NOT regexp_matches(regexp_replace(cb_url, '^\s+|\s+$', '', 'g'), '^(?i)https?://[^/?#\s]+') THEN 'bad cb_url' END,
      CASE WHEN NOT (homepage_url IS NULL OR regexp_matches(homepage_url, '^\s*$'))
             AND NOT regexp_matches(regexp_replace(homepage_url, '^\s+|\s+$', '', 'g'), '^(?i)https?://[^/?#\s]+') THEN 'bad homepage_url' END
    ], lambda x: x IS NOT NULL) AS rs FROM companies) t),
v AS (SELECT * FROM (SELECT *, regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS key,
        row_number() OVER (PARTITION BY regexp_replace(rcid, '^\s+|\s+$', '', 'g') ORDER BY seq DESC) AS rn
      FROM valid_rows WHERE valid) t WHERE rn = 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rcid ORDER BY call_id DESC) AS rn
      FROM provider_calls WHERE service = 'site') t WHERE rn = 1)
SELECT v.key AS rcid,
  CASE WHEN v.homepage_url IS NULL OR v.homepage_url = '' THEN ''
       WHEN starts_with(v.homepage_url, 'http://') OR starts_with(v.homepage_url, 'https://') THEN v.homepage_url
       ELSE 'https://' || v.homepage_url END AS url,
  CASE WHEN v.homepage_url IS NULL OR v.homepage_url = '' THEN false
       ELSE coalesce(l.http_status >= 200 AND l.http_status < 400, false) END AS alive,
  CASE WHEN v.homepage_url IS NULL OR v.homepage_url = '' THEN NULL ELSE l.http_status END AS status_code,
  CASE WHEN v.homepage_url IS NULL OR v.homepage_url = '' THEN 'No URL provided'
       WHEN l.call_id IS NULL THEN 'no recorded response'
       ELSE CASE WHEN l.http_status IS NOT NULL THEN NULL
       WHEN lower(l.error) LIKE '%timeout%' OR lower(l.error) LIKE '%timed out%' THEN 'Timeout'
       WHEN lower(l.error) LIKE '%dns%' OR lower(l.error) LIKE '%name resolution%' THEN 'DNS lookup failed'
       WHEN lower(l.error) LIKE '%refused%' THEN 'Connection refused'
       WHEN lower(l.error) LIKE '%redirect%' THEN 'Too many redirects'
       WHEN lower(l.error) LIKE '%connect%' THEN 'Connection failed'
       ELSE substring(l.error, 1, 100) END END AS error,
  CASE WHEN v.homepage_url IS NULL OR v.homepage_url = '' THEN NULL ELSE l.duration_ms END AS latency_ms
FROM v LEFT JOIN l ON TRY_CAST(v.key AS BIGINT) = l.rcid
