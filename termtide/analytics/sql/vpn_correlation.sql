SELECT country, other.search_term AS other_term, (own.start_date - other.start_date) // 7 AS lag_weeks,
    count(*) AS pairs,
    CASE WHEN min(own.share) < max(own.share) AND min(other.share) < max(other.share)
        THEN corr(own.share, other.share)
    END AS correlation
FROM weekly AS own JOIN weekly AS other USING (country)
WHERE own.search_term = 'vpn' AND other.search_term <> 'vpn'
    AND own.share IS NOT NULL AND other.share IS NOT NULL
    AND own.start_date - other.start_date IN (0, 7, 14)
GROUP BY country, other_term, lag_weeks
HAVING count(*) >= 3
