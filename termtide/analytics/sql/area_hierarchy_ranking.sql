WITH RECURSIVE reached(geoname, area) AS (
    SELECT geoname, geoname FROM geo_areas
    UNION
    SELECT reached.geoname, parent.geoname
    FROM reached
    JOIN geo_areas AS child ON child.geoname = area
    JOIN geo_areas AS parent ON parent.geoname = child.parent_geoname
),
totals AS (
    SELECT area, start_date, search_term, tie_order, sum(searches)::BIGINT AS searches,
        round(100 * sum(searches) / sum(volume))::BIGINT AS search_term_interest
    FROM search_counts JOIN reached USING (geoname)
    WHERE volume > 0
    GROUP BY ALL
)
SELECT area AS geoname, start_date, search_term, searches, search_term_interest,
    row_number() OVER (PARTITION BY area, start_date ORDER BY search_term_interest DESC, tie_order)
        AS rank
FROM totals
