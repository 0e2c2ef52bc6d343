WITH calendar AS (
    SELECT country, search_term,
        unnest(generate_series(min(start_date), max(start_date), INTERVAL 7 DAY))::DATE AS start_date
    FROM weekly
    GROUP BY country, search_term
)
SELECT calendar.*, known.share AS filled_share,
    (calendar.start_date - known.start_date) // 7 AS age_weeks
FROM calendar
ASOF LEFT JOIN (FROM weekly WHERE share IS NOT NULL) AS known USING (country, search_term, start_date)
