-- Successful searches with their hit counts.
SELECT seq, rcid, CAST(coalesce(len(search.raw_response.results), 0) AS INTEGER) AS hits
FROM search_log WHERE (search IS NOT NULL AND (search.error IS NULL OR search.error = ''))
