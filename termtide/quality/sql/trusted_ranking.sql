WITH judged AS (
    SELECT *,
        coalesce(
            least(vpn, hack, cyber, security, wifi) >= 0
                AND greatest(vpn, hack, cyber, security, wifi) <= 100
                AND vpn::HUGEINT + hack + cyber + security + wifi BETWEEN 98 AND 102,
            false
        ) AS sound,
        row_number() OVER (
            PARTITION BY geoname, start_date, end_date
            ORDER BY batch_date DESC, vpn DESC, hack DESC, cyber DESC, security DESC, wifi DESC
        ) AS recency
    FROM raw_interest
),
chosen AS (
    SELECT DISTINCT ON (geoname, start_date, end_date) * FROM judged ORDER BY sound DESC, recency
)
SELECT geoname AS country, search_term, search_term_interest, start_date, end_date,
    row_number() OVER (
        PARTITION BY geoname, start_date, end_date
        ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
    ) AS rank,
    batch_date,
    CASE WHEN NOT sound THEN 'unsound' WHEN recency = 1 THEN 'newest' ELSE 'earlier' END AS pull_used
FROM chosen
UNPIVOT INCLUDE NULLS (search_term_interest FOR search_term IN (vpn, hack, cyber, security, wifi))
