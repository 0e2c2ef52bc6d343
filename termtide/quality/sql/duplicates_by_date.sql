WITH keys AS (
    SELECT 'raw' AS layer, start_date, count(*) AS copies
    FROM raw_interest
    GROUP BY geoname, start_date, end_date
    UNION ALL
    SELECT 'staging', start_date, count(*)
    FROM staged_interest
    GROUP BY country, search_term, start_date, end_date
)
SELECT layer, start_date, sum(copies)::BIGINT AS row_count,
    count(*) FILTER (copies > 1) AS duplicate_keys
FROM keys
GROUP BY ALL
