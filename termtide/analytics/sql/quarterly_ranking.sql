WITH quarters AS (
    SELECT country, date_trunc('quarter', start_date)::DATE AS quarter_start, search_term,
        count(share) AS weeks, sum(share) / count(share) AS mean_share
    FROM weekly
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (
        PARTITION BY country, quarter_start ORDER BY mean_share DESC, search_term = 'vpn', search_term
    ) AS rank
FROM quarters
