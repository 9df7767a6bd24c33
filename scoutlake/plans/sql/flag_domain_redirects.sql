-- Final URL on another authority than the requested one.
SELECT seq, coalesce(CASE
  WHEN website_check.url IS NULL OR regexp_matches(website_check.url, '^\s*$')
    OR website_check.final_url IS NULL OR regexp_matches(website_check.final_url, '^\s*$') THEN false
  ELSE replace(lower(regexp_extract(website_check.url, '://([^/?#]*)', 1)), 'www.', '') <> replace(lower(regexp_extract(website_check.final_url, '://([^/?#]*)', 1)), 'www.', '') END, false) AS is_redirect
FROM search_log
