SELECT country, now.start_date,
    CASE WHEN now.rank = 1 THEN 'took_lead' ELSE 'lost_lead' END AS alert,
    before.rank AS previous_rank, now.rank AS vpn_rank
FROM weekly AS now JOIN weekly AS before USING (country, search_term)
WHERE search_term = 'vpn' AND before.start_date = now.start_date - 7
    AND (now.rank = 1) <> (before.rank = 1)
