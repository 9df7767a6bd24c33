-- One research attempt per (rcid, preset): latest success, else latest failure.
SELECT rcid, preset, seq, first_seq, ok, priority, run_id, genai_adoption_found, findings_count, cost_usd, error
FROM (
  SELECT *, row_number() OVER (PARTITION BY rcid, preset ORDER BY ok DESC, seq DESC) AS rn,
         min(seq) OVER (PARTITION BY rcid, preset) AS first_seq
  FROM (SELECT *, (error IS NULL OR error = '') AS ok FROM research_log) r) t
WHERE rn = 1
