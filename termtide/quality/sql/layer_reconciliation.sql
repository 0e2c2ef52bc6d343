WITH keys AS (
    SELECT country, search_term, start_date, end_date,
        count(pulled.country) > 0 AS in_raw, count(stored.country) > 0 AS in_staging,
        bool_and(stored.search_term_interest IS NOT DISTINCT FROM pulled.search_term_interest) AS same
    FROM newest_ranked AS pulled
    FULL JOIN staged_interest AS stored USING (country, search_term, start_date, end_date)
    GROUP BY ALL
)
SELECT start_date, end_date,
    count(*) FILTER (in_raw AND in_staging AND same) AS matching_keys,
    count(*) FILTER (in_raw AND in_staging AND NOT same) AS differing_keys,
    count(*) FILTER (NOT in_staging) AS raw_only_keys,
    count(*) FILTER (NOT in_raw) AS staging_only_keys
FROM keys
GROUP BY ALL
