WITH judged AS (
    SELECT pull_id, geoname, [vpn, hack, cyber, security, wifi] AS shares,
        len([1 FOR share IN shares IF share = 0]) = 5 AS silent
    FROM snapshot_rows
)
SELECT pull_id, count(*) AS row_count, count(*) - count(geoname) AS unnamed_rows,
    count(geoname) - count(DISTINCT geoname) AS duplicate_rows,
    count(*) FILTER (silent) AS all_zero_rows,
    count(*) FILTER (NOT silent AND list_sum(shares) IS DISTINCT FROM 100) AS bad_total_rows,
    unnamed_rows + duplicate_rows + all_zero_rows + bad_total_rows = 0 AS passed
FROM judged
GROUP BY pull_id
