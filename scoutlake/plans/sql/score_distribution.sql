-- Count and share per score 5..0 for tag v1.
WITH s AS (SELECT research_priority_score AS v FROM score_log WHERE tag = 'v1'),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE v BETWEEN 3 AND 5) AS top FROM s)
SELECT CAST(b.score AS INTEGER) AS score, (SELECT count(*) FROM s WHERE v = b.score) AS count,
  CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * (SELECT count(*) FROM s WHERE v = b.score) / t.total END AS pct,
  CASE WHEN t.total = 0 THEN 0.0 ELSE 100.0 * t.top / t.total END AS share_3_plus
FROM range(0, 6) b(score), t
