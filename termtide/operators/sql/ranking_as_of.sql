SELECT * EXCLUDE (batch_date)
FROM daily_ranked
WHERE batch_date <= DATE '2023-02-26'
QUALIFY batch_date = max(batch_date) OVER (PARTITION BY country, start_date, end_date)
