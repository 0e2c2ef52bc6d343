SELECT * FROM staged_interest WHERE start_date NOT BETWEEN DATE '2023-01-01' AND DATE '2023-02-25'
UNION ALL
SELECT * EXCLUDE (rank, batch_date)
FROM newest_ranked
WHERE start_date BETWEEN DATE '2023-01-01' AND DATE '2023-02-25'
