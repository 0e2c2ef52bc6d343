WITH winners AS (
    SELECT DISTINCT ON (geoname, start_date, end_date) *
    FROM (FROM raw_interest UNION ALL FROM accepted)
    ORDER BY batch_date DESC, vpn DESC, hack DESC, cyber DESC, security DESC, wifi DESC
),
pulled AS (
    SELECT geoname AS country, search_term, search_term_interest, start_date, end_date
    FROM winners
    UNPIVOT INCLUDE NULLS (search_term_interest FOR search_term IN (vpn, hack, cyber, security, wifi))
),
staging AS (
    FROM staged_interest
    UNION ALL
    FROM pulled ANTI JOIN staged_interest USING (country, search_term, start_date, end_date)
)
SELECT *,
    row_number() OVER (
        PARTITION BY country, start_date, end_date
        ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
    ) AS rank
FROM staging
