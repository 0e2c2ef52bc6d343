WITH seen AS (
    SELECT geoname AS country, searches.start_date, text, run_id, triggered_at
    FROM searches
    JOIN requests ON status = 'scheduled' AND received_at <= triggered_at
        AND searches.start_date = triggered_at::DATE - dayofweek(triggered_at)::INTEGER - 7
    QUALIFY rank() OVER (PARTITION BY geoname, searches.start_date ORDER BY triggered_at, run_id) = 1
),
counts AS (
    SELECT country, search_term, tie_order, start_date, count(*) FILTER (text = search_term) AS hits
    FROM seen, terms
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
