-- Distinct non-blank tools in first-seen order per successful adopting attempt.
WITH t AS (
  SELECT seq, coalesce(list_filter(list_transform(findings, lambda x: x.AI_tool_used),
                                   lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^\s*$')), []::VARCHAR[]) AS tools
  FROM research_log WHERE (error IS NULL OR error = '') AND genai_adoption_found)
SELECT seq, array_to_string(d, ', ') AS tools, CAST(len(d) AS INTEGER) AS n_tools
FROM (SELECT seq, list_filter(tools, lambda x, i: list_position(tools, x) = i) AS d FROM t) u
