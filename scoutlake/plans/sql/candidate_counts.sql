-- Distinct qualifying companies per priority.
WITH qual AS (
  SELECT * FROM (
    SELECT rcid, seq, research_priority_score, online_presence_score,
           row_number() OVER (PARTITION BY rcid ORDER BY seq DESC) AS rn
    FROM score_log WHERE research_priority_score >= 4) t WHERE rn = 1)
SELECT research_priority_score, count(*) AS companies FROM qual GROUP BY research_priority_score
