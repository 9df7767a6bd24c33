-- Score rows of tag v1 with sanitized company metadata.
WITH company AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS rn FROM (
      SELECT *, TRY_CAST(regexp_replace(rcid, '^\s+|\s+$', '', 'g') AS BIGINT) AS k FROM companies WHERE regexp_matches(regexp_replace(rcid, '^\s+|\s+$', '', 'g'), '^[0-9]+$')) t
    WHERE k IS NOT NULL) u WHERE rn = 1)
SELECT s.seq, s.rcid, replace(translate(s.name, '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS name,
  replace(translate(coalesce(c.short_description, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS short_description, replace(translate(coalesce(c.category_list, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS category_list,
  replace(translate(coalesce(c.category_groups_list, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS category_groups_list, replace(translate(coalesce(c.homepage_url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS homepage_url,
  replace(translate(coalesce(c.founded_date, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS founded_date, s.online_presence_score, s.research_priority_score,
  replace(translate(s.reasoning, '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS reasoning, replace(translate(coalesce(s.error, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS error
FROM score_log s LEFT JOIN company c ON s.rcid = c.k WHERE s.tag = 'v1'
