-- The research prompt of each candidate; braces doubled in the template are literal.
WITH company AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
      SELECT *, TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k FROM companies WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')) t
    WHERE k IS NOT NULL) u WHERE rn = 1),
qual AS (SELECT * FROM (SELECT rcid, row_number() OVER (PARTITION BY rcid ORDER BY seq DESC) AS rn
         FROM score_log WHERE research_priority_score >= 4) t WHERE rn = 1),
cand AS (SELECT q.rcid, c.name, c.homepage_url, c.short_description FROM qual q JOIN company c ON q.rcid = c.k),
tpl AS (SELECT replace(replace(body, '{{', chr(1)), '}}', chr(2)) AS b FROM prompt_templates WHERE template_id = 'research_v1')
SELECT rcid, replace(replace(
  replace(replace(replace(replace(tpl.b, '{company_name}', coalesce(name, '')), '{rcid}', CAST(rcid AS VARCHAR)),
    '{homepage_url}', CASE WHEN homepage_url IS NULL OR regexp_matches(homepage_url, '^\s*$') THEN 'N/A' ELSE homepage_url END),
    '{short_description}', CASE WHEN short_description IS NULL OR regexp_matches(short_description, '^\s*$') THEN 'N/A' ELSE short_description END),
  chr(1), '{'), chr(2), '}') AS prompt
FROM cand, tpl
