-- One search request per valid company: the template with the clean name.
WITH v AS (
  SELECT *, regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS key,
    row_number() OVER (PARTITION BY regexp_replace(rcid, '^\s+|\s+$', '', 'g') ORDER BY seq DESC) AS rn
  FROM companies
  WHERE coalesce(regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false)
    AND cb_url IS NOT NULL AND regexp_matches(regexp_replace(cb_url, '^\s+|\s+$', '', 'g'), '^(?i)https?://[^/?#\s]+')
    AND (homepage_url IS NULL OR regexp_matches(homepage_url, '^\s*$')
         OR regexp_matches(regexp_replace(homepage_url, '^\s+|\s+$', '', 'g'), '^(?i)https?://[^/?#\s]+')))
SELECT key AS rcid,
  replace((SELECT body FROM prompt_templates WHERE template_id = 'search_v1'), '{company_name}',
          CASE WHEN name IS NULL OR regexp_matches(name, '^\s*$') THEN 'Unknown' ELSE name END) AS query,
  5 AS max_results, 'advanced' AS depth
FROM v WHERE rn = 1
