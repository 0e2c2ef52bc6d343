-- The first write wins, so the stored pulls of the first run go before the snapshots of the second.
WITH chosen AS (
    SELECT DISTINCT ON (geoname, start_date, end_date) *
    FROM (SELECT *, 1 AS run FROM raw_interest UNION ALL SELECT *, 2 FROM accepted)
    ORDER BY run, batch_date DESC, vpn DESC, hack DESC, cyber DESC, security DESC, wifi DESC
)
SELECT geoname AS country, search_term, search_term_interest, start_date, end_date,
    row_number() OVER (
        PARTITION BY geoname, start_date, end_date
        ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
    ) AS rank
FROM chosen
UNPIVOT INCLUDE NULLS (search_term_interest FOR search_term IN (vpn, hack, cyber, security, wifi))
