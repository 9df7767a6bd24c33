-- Category lists split on commas, items trimmed.
SELECT seq,
  CASE WHEN category_list IS NULL OR regexp_matches(category_list, '^\s*$') THEN []::VARCHAR[]
       ELSE list_transform(string_split(category_list, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS categories,
  CASE WHEN category_groups_list IS NULL OR regexp_matches(category_groups_list, '^\s*$') THEN []::VARCHAR[]
       ELSE list_transform(string_split(category_groups_list, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) END AS category_groups
FROM companies
