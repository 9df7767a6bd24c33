-- Routing flags from the stored score.
SELECT seq, rcid, research_priority_score >= 3 AS should_deep_research, research_priority_score >= 4 AS is_high_priority
FROM score_log
