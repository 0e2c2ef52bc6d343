SELECT * EXCLUDE (rank, batch_date) FROM newest_ranked
