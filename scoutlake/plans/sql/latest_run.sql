-- Attempts of the most recently started run present in the log.
WITH runs AS (SELECT run_id, started_at FROM run_params WHERE run_id IN (SELECT run_id FROM research_log)),
latest AS (SELECT run_id FROM runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
SELECT seq, run_id, rcid, preset FROM research_log WHERE run_id IN (SELECT run_id FROM latest)
