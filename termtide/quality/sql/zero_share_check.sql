SELECT country, start_date, end_date, count(*) AS row_count,
    count(*) FILTER (search_term_interest = 0) AS n_zero,
    n_zero = count(search_term_interest) AS all_zero
FROM staged_interest
GROUP BY country, start_date, end_date
HAVING n_zero > 0
