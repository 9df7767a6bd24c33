-- Company lines with an integer key and empty fields as null.
SELECT seq, CASE WHEN regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) END AS rcid_value,
  nullif(org_uuid, '') AS org_uuid, nullif(name, '') AS name, nullif(cb_url, '') AS cb_url,
  nullif(homepage_url, '') AS homepage_url, nullif(short_description, '') AS short_description,
  nullif(category_list, '') AS category_list, nullif(category_groups_list, '') AS category_groups_list,
  nullif(created_date, '') AS created_date, nullif(founded_date, '') AS founded_date, nullif(description, '') AS description
FROM companies
