WITH counts AS (
    SELECT geoname, start_date, wait_days, search_term, tie_order,
        count(*) FILTER (text = search_term) AS hits,
        count(*) FILTER (text = search_term AND received_at < start_date + 7 + wait_days) AS on_time
    FROM searches, terms, (VALUES (0), (1), (3), (7)) AS waits(wait_days)
    WHERE text IN (SELECT search_term FROM terms)
    GROUP BY ALL
),
orders AS (
    SELECT *,
        row_number() OVER (region ORDER BY hits DESC, tie_order)
            <> row_number() OVER (region ORDER BY on_time DESC, tie_order) AS moved
    FROM counts
    WINDOW region AS (PARTITION BY geoname, start_date, wait_days)
)
SELECT start_date, wait_days::BIGINT AS wait_days, sum(hits)::BIGINT AS searches,
    sum(hits - on_time)::BIGINT AS late_searches, count(DISTINCT geoname) AS regions,
    count(DISTINCT geoname) FILTER (moved) AS reordered_regions
FROM orders
GROUP BY ALL
