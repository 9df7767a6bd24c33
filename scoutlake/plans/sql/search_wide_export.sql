-- The wide search table: one row per attempt, five hit slots, sanitized.
SELECT seq, rcid, replace(translate(coalesce(name, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS name, replace(translate(coalesce(short_description, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS short_description,
  replace(translate(coalesce(homepage_url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS homepage_url, coalesce(website_check.is_alive, false) AS website_alive,
  website_check.status_code AS website_status_code, replace(translate(coalesce(website_check.error, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS website_error,
  replace(translate(coalesce(search.query, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS search_query,
  replace(translate(CASE WHEN search.answer IS NOT NULL AND search.answer <> '' THEN search.answer ELSE coalesce(search.raw_response.answer, '') END, '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS search_answer,
  coalesce(search.result_count, 0) AS search_result_count, replace(translate(coalesce(search.error, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS search_error,
  replace(translate(coalesce(search.raw_response.results[1].title, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_1_title, replace(translate(coalesce(search.raw_response.results[1].url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_1_url, replace(translate(coalesce(search.raw_response.results[1].content, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_1_snippet, replace(translate(coalesce(search.raw_response.results[2].title, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_2_title, replace(translate(coalesce(search.raw_response.results[2].url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_2_url, replace(translate(coalesce(search.raw_response.results[2].content, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_2_snippet, replace(translate(coalesce(search.raw_response.results[3].title, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_3_title, replace(translate(coalesce(search.raw_response.results[3].url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_3_url, replace(translate(coalesce(search.raw_response.results[3].content, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_3_snippet, replace(translate(coalesce(search.raw_response.results[4].title, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_4_title, replace(translate(coalesce(search.raw_response.results[4].url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_4_url, replace(translate(coalesce(search.raw_response.results[4].content, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_4_snippet, replace(translate(coalesce(search.raw_response.results[5].title, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_5_title, replace(translate(coalesce(search.raw_response.results[5].url, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_5_url, replace(translate(coalesce(search.raw_response.results[5].content, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS result_5_snippet,
  replace(translate(coalesce(timestamp, ''), '  ‐‑–—‘’“”·', '  ----''''"".'), '…', '...') AS timestamp
FROM search_log
