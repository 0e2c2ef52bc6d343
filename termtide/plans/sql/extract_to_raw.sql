SELECT * FROM raw_interest
UNION ALL
SELECT * FROM accepted
