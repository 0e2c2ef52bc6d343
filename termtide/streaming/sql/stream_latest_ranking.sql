SELECT * FROM newest_ranked
