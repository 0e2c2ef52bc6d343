SELECT country, search_term, start_date, end_date, count(*) AS row_count
FROM staged_interest
GROUP BY ALL
HAVING count(*) > 1
