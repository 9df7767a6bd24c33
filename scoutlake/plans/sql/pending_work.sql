-- Company keys never searched.
SELECT DISTINCT TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS rcid FROM companies
WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$') AND TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) IS NOT NULL
  AND TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) NOT IN (SELECT rcid FROM search_log WHERE rcid IS NOT NULL)
