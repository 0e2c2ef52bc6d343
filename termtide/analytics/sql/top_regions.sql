SELECT start_date, search_term,
    row_number() OVER (PARTITION BY start_date, search_term ORDER BY share DESC, country) AS place,
    country, share AS search_term_interest
FROM weekly
WHERE share IS NOT NULL
QUALIFY place <= 10
