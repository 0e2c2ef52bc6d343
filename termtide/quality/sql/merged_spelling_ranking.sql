WITH named AS (
    SELECT *, lower(regexp_replace(trim(geoname, ' '), ' +', ' ', 'g')) AS family,
        count(*) OVER (PARTITION BY geoname) AS uses
    FROM raw_interest
),
usual AS (
    SELECT DISTINCT ON (family) family, geoname AS country FROM named ORDER BY uses DESC, geoname
),
chosen AS (
    SELECT DISTINCT ON (family, start_date, end_date) *
    FROM named JOIN usual USING (family)
    ORDER BY batch_date DESC, vpn DESC, hack DESC, cyber DESC, security DESC, wifi DESC
)
SELECT country, search_term, search_term_interest, start_date, end_date,
    row_number() OVER (
        PARTITION BY country, start_date, end_date
        ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
    ) AS rank
FROM chosen
UNPIVOT INCLUDE NULLS (search_term_interest FOR search_term IN (vpn, hack, cyber, security, wifi))
