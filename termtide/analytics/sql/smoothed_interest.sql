WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY country, search_term ORDER BY start_date) AS step
    FROM weekly
    WHERE share IS NOT NULL
)
SELECT country, search_term, now.start_date, now.share AS search_term_interest,
    sum(pow(0.7, now.step - past.step) * past.share * CASE past.step WHEN 1 THEN 1 ELSE 0.3 END)
        AS smoothed_share
FROM steps AS now JOIN steps AS past USING (country, search_term)
WHERE past.step <= now.step
GROUP BY ALL
