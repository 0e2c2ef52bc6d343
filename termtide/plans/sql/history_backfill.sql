SELECT geoname AS country, search_term, search_term_interest, start_date,
    start_date + 7 AS end_date, rank
FROM search_ranks
WHERE start_date >= DATE '2020-01-01' AND start_date + 7 <= DATE '2023-05-31'
