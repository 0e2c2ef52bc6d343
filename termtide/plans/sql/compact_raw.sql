SELECT newest.*, removed_rows
FROM newest
JOIN (
    SELECT geoname, start_date, end_date, count(*) - 1 AS removed_rows FROM raw_interest GROUP BY ALL
) USING (geoname, start_date, end_date)
