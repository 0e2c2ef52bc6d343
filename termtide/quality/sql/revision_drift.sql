WITH ends AS (
    SELECT country, search_term, start_date, end_date,
        first(search_term_interest ORDER BY batch_date) AS first_share,
        last(search_term_interest ORDER BY batch_date) AS newest_share,
        arg_min(rank, batch_date) <> arg_max(rank, batch_date) AS moved
    FROM daily_ranked
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT country, search_term, count(*) AS repulled_windows,
    count(*) FILTER (first_share IS DISTINCT FROM newest_share) AS share_changes,
    count(*) FILTER (moved) AS rank_changes,
    avg(abs(newest_share - first_share)) AS mean_abs_change,
    max(abs(newest_share - first_share)) AS max_abs_change
FROM ends
GROUP BY ALL
