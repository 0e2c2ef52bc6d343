WITH changes AS (
    SELECT * FROM daily_ranked
    WINDOW by_day AS (PARTITION BY country, search_term, start_date, end_date ORDER BY batch_date)
    QUALIFY rank IS DISTINCT FROM lag(rank) OVER by_day
        OR search_term_interest IS DISTINCT FROM lag(search_term_interest) OVER by_day
)
SELECT * EXCLUDE (batch_date), batch_date AS valid_from, lead(batch_date) OVER by_day AS valid_to
FROM changes
WINDOW by_day AS (PARTITION BY country, search_term, start_date, end_date ORDER BY batch_date)
