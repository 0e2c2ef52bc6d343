SELECT country, other.search_term AS other_term,
    count(*) FILTER (own.share > other.share) AS weeks_ahead,
    count(*) FILTER (own.share < other.share) AS weeks_behind,
    count(*) FILTER (own.share = other.share) AS weeks_tied,
    count(*) - count(own.share - other.share) AS weeks_unknown,
    avg(own.share - other.share) AS mean_margin
FROM weekly AS own JOIN weekly AS other USING (country, start_date)
WHERE own.search_term = 'vpn' AND other.search_term <> 'vpn'
GROUP BY ALL
