-- Per searched key: ever succeeded, ever failed, attempts.
SELECT rcid, bool_or((search IS NOT NULL AND (search.error IS NULL OR search.error = ''))) AS ever_ok, bool_or(NOT (search IS NOT NULL AND (search.error IS NULL OR search.error = ''))) AS ever_failed, count(*) AS attempts
FROM search_log GROUP BY rcid
