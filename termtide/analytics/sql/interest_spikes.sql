WITH judged AS (
    SELECT country, search_term, start_date, share AS search_term_interest,
        median(share::DOUBLE) OVER history AS baseline, share - baseline AS deviation,
        count(share) OVER history AS history_weeks
    FROM weekly
    WINDOW history AS (
        PARTITION BY country, search_term ORDER BY start_date
        RANGE BETWEEN INTERVAL 84 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    )
)
SELECT * FROM judged WHERE history_weeks >= 8 AND abs(deviation) >= 15
