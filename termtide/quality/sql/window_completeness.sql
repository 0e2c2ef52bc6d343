WITH present AS (
    SELECT geoname, start_date, count(*) AS pulls, min(batch_date - end_date) AS lag,
        bool_and(batch_date < end_date) AS premature
    FROM raw_interest
    WHERE dayofweek(start_date) = 0 AND end_date = start_date + 7
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 7 DAY))::DATE
        AS start_date
    FROM present
),
paired AS (
    FROM present
    FULL JOIN (SELECT geoname, start_date + 7 AS start_date, true AS was_there FROM present)
        USING (geoname, start_date)
)
SELECT start_date, coalesce(sum(pulls), 0)::BIGINT AS row_count, count(pulls) AS regions,
    count(pulls) FILTER (was_there IS NULL) AS added_regions,
    count(was_there) FILTER (pulls IS NULL) AS dropped_regions,
    count(*) FILTER (premature) AS premature_regions, min(lag) AS first_pull_lag
FROM calendar LEFT JOIN paired USING (start_date)
GROUP BY ALL
