WITH shares AS (
    SELECT *, CASE WHEN volume >= 3 THEN search_term_interest ELSE 0 END AS share FROM search_ranks
)
SELECT geoname,
    max(share) FILTER (search_term = 'vpn') AS vpn,
    max(share) FILTER (search_term = 'hack') AS hack,
    max(share) FILTER (search_term = 'cyber') AS cyber,
    max(share) FILTER (search_term = 'security') AS security,
    max(share) FILTER (search_term = 'wifi') AS wifi,
    start_date, start_date + 7 AS end_date, volume::BIGINT AS volume
FROM shares
GROUP BY ALL
