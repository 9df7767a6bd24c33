-- Five hit slots per search attempt.
SELECT seq, CAST(slot AS INTEGER) AS slot,
  coalesce(search.raw_response.results[slot].title, '') AS title,
  coalesce(search.raw_response.results[slot].url, '') AS url,
  coalesce(search.raw_response.results[slot].content, '') AS snippet,
  coalesce(len(search.raw_response.results), 0) >= slot AND search.raw_response.results[slot] IS NOT NULL AS filled
FROM search_log, range(1, 6) r(slot)
