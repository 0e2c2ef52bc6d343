SELECT *, false AS is_new FROM staged_interest
UNION ALL
SELECT * EXCLUDE (rank, batch_date), true
FROM newest_ranked ANTI JOIN staged_interest USING (country, search_term, start_date, end_date)
