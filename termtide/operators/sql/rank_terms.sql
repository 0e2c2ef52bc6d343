SELECT * FROM staged_ranked
