WITH ordered AS (
    SELECT geoname, start_date, volume::BIGINT AS volume,
        first(search_term ORDER BY searches DESC, tie_order) AS leader,
        list(searches ORDER BY searches DESC) AS counts
    FROM search_counts
    WHERE volume > 0
    GROUP BY ALL
)
SELECT geoname, start_date, volume, leader,
    counts[1] AS leader_searches, counts[2] AS runner_up_searches,
    (counts[1] - counts[2]) / sqrt(counts[1] + counts[2]) AS lead_score,
    lead_score >= 1.96 AS decisive
FROM ordered
