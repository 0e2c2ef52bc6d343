SELECT country, start_date, end_date,
    try_cast(coalesce(sum(search_term_interest), 0) AS BIGINT) AS share_total,
    count(*) AS row_count, count(*) - count(search_term_interest) AS null_shares
FROM staged_interest
GROUP BY ALL
HAVING share_total IS DISTINCT FROM 100
