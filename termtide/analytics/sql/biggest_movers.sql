WITH moves AS (
    SELECT now.*, now.share - before.share AS delta,
        CASE WHEN now.share > before.share THEN 'up' ELSE 'down' END AS direction
    FROM weekly AS now
    JOIN weekly AS before
        ON before.country = now.country AND before.search_term = now.search_term
        AND before.start_date = now.start_date - 7
    WHERE now.share <> before.share
)
SELECT start_date, search_term, direction,
    row_number() OVER (
        PARTITION BY start_date, search_term, direction ORDER BY abs(delta) DESC, country
    ) AS place,
    country, share AS search_term_interest, delta AS interest_delta
FROM moves
QUALIFY place <= 5
