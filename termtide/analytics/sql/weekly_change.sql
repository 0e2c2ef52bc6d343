WITH sevens AS (
    SELECT * EXCLUDE (batch_date) FROM newest_ranked WHERE end_date = start_date + 7
)
SELECT now.*, now.search_term_interest - before.search_term_interest AS interest_delta,
    now.rank - before.rank AS rank_delta
FROM sevens AS now
LEFT JOIN sevens AS before
    ON before.country = now.country AND before.search_term = now.search_term
    AND before.end_date = now.start_date
