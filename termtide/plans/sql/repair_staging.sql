SELECT country, search_term, max(search_term_interest) AS search_term_interest, start_date, end_date,
    count(*) AS stored_rows,
    count(DISTINCT coalesce(search_term_interest::VARCHAR, 'none')) > 1 AS conflicting
FROM staged_interest
GROUP BY ALL
