WITH present AS (
    SELECT DISTINCT country AS geoname, start_date FROM weekly
),
expected AS (
    SELECT geoname, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE AS start_date
    FROM (SELECT geoname, min(start_date) AS first_week FROM present GROUP BY ALL),
        (SELECT max(start_date) AS last_week FROM present)
),
missing AS (
    SELECT *,
        start_date - 7 * row_number() OVER (PARTITION BY geoname ORDER BY start_date)::INTEGER AS gap
    FROM expected ANTI JOIN present USING (geoname, start_date)
)
SELECT geoname, min(start_date) AS gap_start, max(start_date) + 7 AS gap_end,
    count(*) AS missing_weeks
FROM missing
GROUP BY geoname, gap
