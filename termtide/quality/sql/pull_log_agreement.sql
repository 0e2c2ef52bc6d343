WITH compared AS (
    SELECT country, any_value(volume) AS volume,
        avg(abs(share - search_term_interest)) AS gap,
        bool_or(weekly.rank = 1 AND search_ranks.rank = 1) AS same_leader,
        bool_and(weekly.rank = search_ranks.rank) AS same_order
    FROM weekly
    JOIN search_ranks USING (search_term, start_date)
    WHERE geoname = country AND volume >= 3
    GROUP BY country, start_date
    HAVING count(*) FILTER (share BETWEEN 0 AND 100) = 5 AND sum(share) BETWEEN 98 AND 102
)
SELECT country, count(*) AS weeks, sum(volume)::BIGINT AS searches,
    sum(gap * volume) / sum(volume) AS mean_gap,
    count(*) FILTER (same_leader) AS same_leader_weeks,
    count(*) FILTER (same_order) AS same_order_weeks
FROM compared
GROUP BY country
