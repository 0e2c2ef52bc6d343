SELECT now.search_term, before.rank AS from_rank, now.rank AS to_rank, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY now.search_term, before.rank) AS probability
FROM weekly AS now
JOIN weekly AS before
    ON before.country = now.country AND before.search_term = now.search_term
    AND before.start_date = now.start_date - 7
GROUP BY now.search_term, before.rank, now.rank
