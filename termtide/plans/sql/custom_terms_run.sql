WITH own_terms(search_term, tie_order) AS (
    VALUES ('free vpn', 1), ('proxy', 2), ('écoute', 3), ('vpn', 4)
),
counts AS (
    SELECT geoname AS country, search_term, tie_order, start_date,
        count(*) FILTER (text = search_term) AS hits
    FROM searches, own_terms
    GROUP BY ALL
),
shares AS (
    SELECT *,
        round(100 * hits / greatest(sum(hits) OVER (PARTITION BY country, start_date), 1)) AS share
    FROM counts
)
SELECT country, search_term, share::BIGINT AS search_term_interest, start_date,
    start_date + 7 AS end_date,
    row_number() OVER (PARTITION BY country, start_date ORDER BY share DESC, tie_order) AS rank
FROM shares
