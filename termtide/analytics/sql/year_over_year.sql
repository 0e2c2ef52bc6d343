WITH months AS (
    SELECT country, search_term, date_trunc('month', start_date)::DATE AS month_start,
        count(*) AS weeks, avg(share) AS mean_share
    FROM weekly
    WHERE share IS NOT NULL
    GROUP BY ALL
)
SELECT now.*, before.mean_share AS prior_mean_share
FROM months AS now
LEFT JOIN months AS before
    ON before.country = now.country AND before.search_term = now.search_term
    AND before.month_start + INTERVAL 1 YEAR = now.month_start
