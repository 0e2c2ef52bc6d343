WITH scheduled AS (
    SELECT *, triggered_at::DATE - dayofweek(triggered_at)::INTEGER AS sunday FROM requests
),
resolved AS (
    SELECT run_id, status,
        CASE status WHEN 'scheduled' THEN sunday - 7 WHEN 'manual' THEN start_date END AS start_date,
        CASE status WHEN 'scheduled' THEN sunday WHEN 'manual' THEN end_date END AS end_date
    FROM scheduled
)
SELECT *, start_date::VARCHAR || ' ' || end_date::VARCHAR AS timeframe FROM resolved
