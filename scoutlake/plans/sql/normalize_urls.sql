-- Homepage URLs prepared for probing.
SELECT seq,
  CASE WHEN homepage_url IS NULL OR homepage_url = '' THEN ''
       WHEN starts_with(homepage_url, 'http://') OR starts_with(homepage_url, 'https://') THEN homepage_url
       ELSE 'https://' || homepage_url END AS url,
  CASE WHEN homepage_url IS NULL OR homepage_url = '' THEN 'No URL provided' END AS error
FROM companies
