SELECT 'csv' AS file_format, * FROM raw_interest
UNION ALL
SELECT 'parquet', * FROM raw_interest
