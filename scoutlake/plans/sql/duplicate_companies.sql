-- Company keys linked by a shared homepage host, registry URL or organisation id.
WITH RECURSIVE line AS (
  SELECT TRY_CAST(trim(rcid, chr(32) || chr(9) || chr(10) || chr(13)) AS BIGINT) AS k, lower(trim(homepage_url)) AS url,
         lower(trim(cb_url)) AS cb, lower(trim(org_uuid)) AS org
  FROM companies WHERE regexp_matches(trim(rcid, chr(32) || chr(9) || chr(10) || chr(13)), '^[0-9]+$')),
host AS (SELECT k, regexp_replace(split_part(split_part(split_part(split_part(
           regexp_replace(url, '^https?://', ''), '/', 1), ':', 1), '?', 1), '#', 1), '^www\.', '') AS h FROM line),
held AS (
  SELECT DISTINCT k, 'h' || h AS v FROM host WHERE contains(h, '.')
  UNION SELECT k, 'c' || cb FROM line WHERE cb <> ''
  UNION SELECT k, 'o' || org FROM line WHERE org <> ''),
link AS (SELECT DISTINCT a.k AS a, b.k AS b FROM held a JOIN held b USING (v) WHERE a.k IS NOT NULL AND b.k IS NOT NULL),
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a)
SELECT a AS rcid, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a HAVING count(*) > 1
