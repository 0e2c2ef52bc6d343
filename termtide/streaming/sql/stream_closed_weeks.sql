WITH on_time AS (
    SELECT *,
        greatest(count(search_term) OVER (PARTITION BY geoname, start_date), 1) AS volume
    FROM searches LEFT JOIN terms ON search_term = text
    WHERE received_at < start_date + 9 AND start_date + 9 <= (SELECT max(received_at) FROM search_log)
)
SELECT geoname,
    round(100 * count(*) FILTER (text = 'vpn') / volume)::BIGINT AS vpn,
    round(100 * count(*) FILTER (text = 'hack') / volume)::BIGINT AS hack,
    round(100 * count(*) FILTER (text = 'cyber') / volume)::BIGINT AS cyber,
    round(100 * count(*) FILTER (text = 'security') / volume)::BIGINT AS security,
    round(100 * count(*) FILTER (text = 'wifi') / volume)::BIGINT AS wifi,
    start_date, start_date + 7 AS end_date
FROM on_time
GROUP BY geoname, start_date, volume
