WITH merged AS (
    SELECT country, search_term, pulled.search_term_interest, start_date, end_date,
        CASE
            WHEN count(stored.country) = 0 THEN 'inserted'
            WHEN bool_or(stored.search_term_interest IS DISTINCT FROM pulled.search_term_interest)
                THEN 'updated'
            ELSE 'unchanged'
        END AS merge_action
    FROM newest_ranked AS pulled
    LEFT JOIN staged_interest AS stored USING (country, search_term, start_date, end_date)
    GROUP BY country, search_term, pulled.search_term_interest, start_date, end_date
    UNION ALL
    SELECT *, 'kept'
    FROM staged_interest ANTI JOIN newest_ranked USING (country, search_term, start_date, end_date)
)
SELECT * EXCLUDE (merge_action),
    row_number() OVER (
        PARTITION BY country, start_date, end_date
        ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
    ) AS rank,
    merge_action
FROM merged
