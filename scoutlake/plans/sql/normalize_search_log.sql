-- Search rows with every nested field defaulted.
SELECT seq,
  coalesce(website_check.url, '') AS url, coalesce(website_check.final_url, '') AS final_url,
  coalesce(website_check.is_alive, false) AS is_alive, website_check.status_code AS status_code,
  coalesce(website_check.error, '') AS site_error, coalesce(search.query, '') AS query,
  CASE WHEN search.answer IS NOT NULL AND search.answer <> '' THEN search.answer
       ELSE coalesce(search.raw_response.answer, '') END AS answer,
  coalesce(search.result_count, 0) AS result_count, coalesce(search.error, '') AS search_error,
  CAST(coalesce(len(search.raw_response.results), 0) AS INTEGER) AS hits,
  coalesce(list_avg(list_filter(list_transform(search.raw_response.results, lambda h: h.score), lambda x: x IS NOT NULL)), 0.0) AS mean_score
FROM search_log
