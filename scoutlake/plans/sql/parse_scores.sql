-- Recorded scoring responses as two integer scores.
WITH c AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) AND starts_with(ltrim(body), '{')
                 THEN json_extract_string(body, '$.choices[0].message.content') END AS raw_content
  FROM provider_calls WHERE service = 'score'),
o AS (SELECT *, CASE WHEN coalesce(json_valid(raw_content), false) AND starts_with(ltrim(raw_content), '{') THEN raw_content END AS content FROM c),
s AS (SELECT *, CASE WHEN json_type(content, '$.online_presence_score') IS NULL THEN 0
       WHEN json_type(content, '$.online_presence_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(content, '$.online_presence_score') AS INTEGER)
       WHEN json_type(content, '$.online_presence_score') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(content, '$.online_presence_score') AS DOUBLE)) AS INTEGER)
       WHEN json_type(content, '$.online_presence_score') = 'VARCHAR' AND regexp_matches(json_extract_string(content, '$.online_presence_score'), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(json_extract_string(content, '$.online_presence_score')) AS INTEGER) END AS p, json_type(content, '$.online_presence_score') IS NOT NULL AS has_p,
  CASE WHEN json_type(content, '$.research_priority_score') IS NULL THEN 0
       WHEN json_type(content, '$.research_priority_score') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(content, '$.research_priority_score') AS INTEGER)
       WHEN json_type(content, '$.research_priority_score') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(content, '$.research_priority_score') AS DOUBLE)) AS INTEGER)
       WHEN json_type(content, '$.research_priority_score') = 'VARCHAR' AND regexp_matches(json_extract_string(content, '$.research_priority_score'), '^\s*[+-]?[0-9]+\s*$')
         THEN TRY_CAST(trim(json_extract_string(content, '$.research_priority_score')) AS INTEGER) END AS r, json_type(content, '$.research_priority_score') IS NOT NULL AS has_r FROM o),
f AS (SELECT *, error IS NOT NULL OR coalesce(http_status >= 400, false) OR content IS NULL
                OR (has_p AND p IS NULL) OR (has_r AND r IS NULL) AS failed FROM s)
SELECT call_id, CASE WHEN failed THEN 0 ELSE p END AS online_presence_score,
  CASE WHEN failed THEN 0 ELSE r END AS research_priority_score,
  CASE WHEN failed THEN '' ELSE coalesce(json_extract_string(content, '$.reasoning'), '') END AS reasoning, failed
FROM f
