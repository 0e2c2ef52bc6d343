SELECT * EXCLUDE (rank, batch_date)
FROM newest_ranked ANTI JOIN staged_interest USING (country, search_term, start_date, end_date)
