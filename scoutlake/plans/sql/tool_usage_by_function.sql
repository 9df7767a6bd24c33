-- Tool mentions per business function over best attempts that adopted.
WITH best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY rcid, preset ORDER BY ok DESC, seq DESC) AS rn
  FROM (SELECT *, (error IS NULL OR error = '') AS ok FROM research_log) r) t WHERE rn = 1),
f AS (SELECT rcid, unnest(findings) AS f FROM best WHERE ok AND genai_adoption_found),
t AS (SELECT rcid, f.business_function AS business_function, regexp_replace(f.AI_tool_used, '^\s+|\s+$', '', 'g') AS tool FROM f)
SELECT business_function, tool, count(*) AS findings, count(DISTINCT rcid) AS companies
FROM t WHERE tool IS NOT NULL AND tool <> '' GROUP BY business_function, tool
