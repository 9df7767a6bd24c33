-- Agreement of each pair of presets on the companies both researched.
WITH best AS (
  SELECT rcid, preset, coalesce(genai_adoption_found, false) AS yes, coalesce(len(findings), 0) AS n, coalesce(cost_usd, 0) AS cost
  FROM research_log WHERE error IS NULL OR error = ''
  QUALIFY row_number() OVER (PARTITION BY rcid, preset ORDER BY seq DESC) = 1)
SELECT a.preset AS preset_a, b.preset AS preset_b, count(*) AS companies,
       count(*) FILTER (a.yes AND b.yes) AS both_adopt, count(*) FILTER (a.yes AND NOT b.yes) AS only_a,
       count(*) FILTER (b.yes AND NOT a.yes) AS only_b, count(*) FILTER (NOT a.yes AND NOT b.yes) AS none_adopt,
       count(*) FILTER (a.yes = b.yes) / count(*) AS agreement,
       sum(a.n) AS findings_a, sum(b.n) AS findings_b, sum(a.cost) AS cost_a, sum(b.cost) AS cost_b
FROM best a JOIN best b ON a.rcid = b.rcid AND a.preset < b.preset GROUP BY ALL
