SELECT pull_id, geoname, vpn, hack, cyber, security, wifi, extract_start, extract_end, pulled_at,
    CASE
        WHEN geoname IS NULL THEN 'no_region'
        WHEN start_date IS NULL THEN 'bad_start'
        WHEN end_date IS NULL THEN 'bad_end'
    END AS reason
FROM stamped
WHERE reason IS NOT NULL
