-- Attempt timestamps in UTC and run labels.
SELECT seq, ts, preset || '_' || strftime(timezone('UTC', ts), '%Y%m%d_%H%M%S') AS label
FROM (SELECT seq, preset, (CASE WHEN regexp_matches(trim(timestamp), '(Z|[+-][0-9][0-9]:[0-9][0-9])$') THEN TRY_CAST(trim(timestamp) AS TIMESTAMPTZ)
      ELSE timezone('UTC', TRY_CAST(trim(timestamp) AS TIMESTAMP)) END) AS ts FROM research_log) t
