SELECT geoname, start_date, end_date, count(*) AS row_count,
    count(DISTINCT [vpn, hack, cyber, security, wifi]) AS distinct_values,
    min(batch_date) AS first_batch_date, max(batch_date) AS last_batch_date
FROM raw_interest
GROUP BY ALL
HAVING count(*) > 1
