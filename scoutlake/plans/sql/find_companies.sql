-- Valid companies whose name matches 'labs', ignoring case.
WITH valid_rows AS (
  SELECT *, len(rs) = 0 AS valid FROM (
    SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false) THEN 'bad rcid' END,
      CASE WHEN cb_url IS NULL OR regexp_matches(cb_url, '^\s*$')
             OR NOT regexp_matches(regexp_replace(cb_url, '^\s+|\s+$', '', 'g'), '^(?i)https?://[^/?#\s]+') THEN 'bad cb_url' END,
      CASE WHEN NOT (homepage_url IS NULL OR regexp_matches(homepage_url, '^\s*$'))
             AND NOT regexp_matches(regexp_replace(homepage_url, '^\s+|\s+$', '', 'g'), '^(?i)https?://[^/?#\s]+') THEN 'bad homepage_url' END
    ], lambda x: x IS NOT NULL) AS rs FROM companies) t)
SELECT seq, rcid, name FROM valid_rows WHERE valid AND regexp_matches(name, '(?i)labs')
