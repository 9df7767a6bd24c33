-- Every score row with company metadata.
WITH company AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
      SELECT *, TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k FROM companies WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')) t
    WHERE k IS NOT NULL) u WHERE rn = 1)
SELECT s.seq, s.rcid, s.name, c.k IS NOT NULL AS matched,
  coalesce(c.short_description, '') AS short_description, coalesce(c.category_list, '') AS category_list,
  coalesce(c.category_groups_list, '') AS category_groups_list, coalesce(c.homepage_url, '') AS homepage_url,
  coalesce(c.founded_date, '') AS founded_date
FROM score_log s LEFT JOIN company c ON s.rcid = c.k
