-- Per scoring tag, how well scores tell adopters from other researched companies, over all pairs.
WITH s AS (SELECT tag, rcid, research_priority_score AS p FROM (
    SELECT *, row_number() OVER (PARTITION BY tag, rcid ORDER BY seq DESC) AS rn FROM score_log
    WHERE (error IS NULL OR error = '') AND research_priority_score BETWEEN 0 AND 5) WHERE rn = 1),
b AS (SELECT rcid, coalesce(bool_or(genai_adoption_found), false) AS adopter FROM (
    SELECT *, row_number() OVER (PARTITION BY rcid, preset ORDER BY seq DESC) AS rn FROM research_log WHERE error IS NULL OR error = '') WHERE rn = 1 GROUP BY rcid),
j AS (SELECT s.*, b.adopter FROM s LEFT JOIN b USING (rcid))
SELECT t.tag, count(j.rcid) AS scored, count(adopter) AS researched, count(*) FILTER (adopter) AS adopters,
  (SELECT avg(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0.0 END) FROM j x JOIN j y ON x.tag = y.tag WHERE x.tag = t.tag AND x.adopter AND NOT y.adopter) AS auc,
  count(adopter) FILTER (p >= 4) AS selected, count(*) FILTER (adopter AND p >= 4) AS selected_adopters, count(*) FILTER (adopter AND p < 4) AS missed_adopters
FROM (SELECT DISTINCT tag FROM score_log) t LEFT JOIN j ON j.tag = t.tag GROUP BY t.tag
