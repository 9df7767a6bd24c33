-- Listed, researched and adopting companies and their findings per category group.
WITH company AS (
  SELECT TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k, category_groups_list AS g FROM companies
  WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY seq DESC) = 1),
item AS (SELECT DISTINCT k, trim(i) AS industry FROM (SELECT k, unnest(string_split(g, ',')) AS i FROM company) WHERE trim(i) <> ''),
listed AS (SELECT * FROM item UNION ALL SELECT k, 'Unknown' FROM company WHERE k NOT IN (SELECT k FROM item)),
best AS (SELECT * FROM research_log WHERE error IS NULL OR error = ''
         QUALIFY row_number() OVER (PARTITION BY rcid, preset ORDER BY seq DESC) = 1),
verdict AS (SELECT rcid, bool_or(coalesce(genai_adoption_found, false)) AS adopted, sum(coalesce(len(findings), 0)) AS n
            FROM best GROUP BY rcid)
SELECT industry, count(*) AS listed, count(rcid) AS researched, count(*) FILTER (adopted) AS adopters,
       coalesce(sum(n), 0) AS findings, coalesce(count(*) FILTER (adopted) / nullif(count(rcid), 0), 0) AS adoption_rate
FROM listed LEFT JOIN verdict ON k = rcid GROUP BY industry
