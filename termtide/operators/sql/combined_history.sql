SELECT geoname AS country, search_term, search_term_interest, start_date, end_date
FROM raw_interest
UNPIVOT INCLUDE NULLS (search_term_interest FOR search_term IN (vpn, hack, cyber, security, wifi))
UNION
SELECT * FROM staged_interest
