SELECT * EXCLUDE (batch_date) FROM newest_ranked
