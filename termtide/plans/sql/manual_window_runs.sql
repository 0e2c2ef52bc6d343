WITH windows AS (
    SELECT DISTINCT start_date, end_date FROM requests WHERE status = 'manual'
),
counts AS (
    SELECT geoname AS country, search_term, tie_order, windows.start_date, end_date,
        count(*) FILTER (text = search_term) AS hits
    FROM searches
    JOIN windows ON searched_at >= windows.start_date AND searched_at < end_date, terms
    GROUP BY ALL
),
shares AS (
    SELECT *,
        round(100 * hits / greatest(sum(hits) OVER (PARTITION BY country, start_date, end_date), 1))
            AS share
    FROM counts
)
SELECT country, search_term, share::BIGINT AS search_term_interest, start_date, end_date,
    row_number() OVER (PARTITION BY country, start_date, end_date ORDER BY share DESC, tie_order)
        AS rank
FROM shares
