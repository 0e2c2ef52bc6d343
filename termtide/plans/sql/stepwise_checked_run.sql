WITH staging AS (
    FROM staged_interest
    UNION ALL
    SELECT country, search_term, search_term_interest, start_date, end_date
    FROM newest_ranked ANTI JOIN staged_interest USING (country, search_term, start_date, end_date)
),
numbered AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY country, start_date, end_date
            ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
        ) AS rank
    FROM staging
),
long_rows AS (
    SELECT 'staging' AS layer, *, NULL AS rank FROM staging
    UNION ALL
    SELECT 'final', * FROM ranked_interest
    UNION ALL
    SELECT 'final', *
    FROM numbered ANTI JOIN ranked_interest USING (country, search_term, start_date, end_date)
),
judged_rows AS (
    SELECT *,
        row_number() OVER (PARTITION BY layer, country, start_date, end_date, search_term, rank) = 2
            AS is_second_copy,
        rank <> row_number() OVER (
            PARTITION BY layer, country, start_date, end_date
            ORDER BY search_term_interest DESC, search_term = 'vpn', search_term, rank
        ) AS is_misranked
    FROM long_rows
),
share_groups AS (
    SELECT 'raw' AS layer, start_date, 1 AS size,
        (row_number() OVER (PARTITION BY geoname, start_date, end_date) = 2)::BIGINT AS repeats,
        [vpn, hack, cyber, security, wifi] AS shares, NULL::BOOLEAN AS is_broken
    FROM raw_interest
    UNION ALL
    SELECT layer, start_date, count(*), count(*) FILTER (is_second_copy), list(search_term_interest),
        bool_or(is_misranked)
    FROM judged_rows
    GROUP BY layer, country, start_date, end_date
)
SELECT layer, start_date, sum(size)::BIGINT AS row_count, sum(repeats)::BIGINT AS duplicate_keys,
    count(*) FILTER (list_sum(shares) IS DISTINCT FROM 100) AS wrong_totals,
    count(*) FILTER (list_contains(shares, 0)) AS zero_groups,
    sum(is_broken::INTEGER)::BIGINT AS broken_rankings
FROM share_groups
GROUP BY layer, start_date
