SELECT country, search_term, now.start_date, now.share AS search_term_interest,
    avg(past.share) FILTER (past.start_date > now.start_date - 28) AS mean_4w,
    avg(past.share) AS mean_13w, count(past.share) AS weeks_13w
FROM weekly AS now JOIN weekly AS past USING (country, search_term)
WHERE past.start_date BETWEEN now.start_date - 84 AND now.start_date
GROUP BY ALL
