SELECT geoname AS country, search_term, search_term_interest, start_date,
    start_date + 7 AS end_date, rank, searches
FROM search_ranks
WHERE volume > 0
