WITH longer_list AS (
    SELECT search_term FROM terms UNION ALL SELECT 'proxy'
),
counts AS (
    SELECT country, search_term, stored.start_date, end_date,
        count(*) FILTER (text = search_term) AS hits
    FROM (SELECT DISTINCT country, start_date, end_date FROM ranked_interest) AS stored
    JOIN searches ON geoname = country AND searched_at >= stored.start_date
        AND searched_at < end_date, longer_list
    GROUP BY ALL
),
pulled AS (
    SELECT country, search_term, round(100 * hits / volume)::BIGINT AS search_term_interest,
        start_date, end_date
    FROM (SELECT *, sum(hits) OVER (PARTITION BY country, start_date, end_date) AS volume FROM counts)
    WHERE volume > 0
),
merged AS (
    SELECT *, NULL AS rank, true AS restated FROM pulled
    UNION ALL
    SELECT *, false
    FROM ranked_interest ANTI JOIN pulled USING (country, search_term, start_date, end_date)
)
SELECT country, search_term, search_term_interest, start_date, end_date,
    CASE
        WHEN bool_or(restated) OVER (PARTITION BY country, start_date, end_date)
        THEN row_number() OVER (
            PARTITION BY country, start_date, end_date
            ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
        )
        ELSE merged.rank
    END AS rank,
    restated
FROM merged
