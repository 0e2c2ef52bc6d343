SELECT * EXCLUDE (batch_date), batch_date AS loaded_on
FROM daily_ranked
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY country, start_date, end_date)
