WITH peopled AS (
    SELECT weekly.*, population::HUGEINT AS people, coalesce(world_zone, 'unknown') AS zone_name
    FROM weekly JOIN geo_areas ON geoname = country
    WHERE population > 0 AND share IS NOT NULL
),
sums AS (
    SELECT CASE WHEN zone_name IS NULL THEN 'world' ELSE 'zone' END AS scope,
        coalesce(zone_name, 'all') AS world_zone, start_date, search_term, count(*) AS regions,
        sum(share * people) AS weighted, sum(people) AS weight
    FROM peopled
    GROUP BY start_date, search_term, ROLLUP (zone_name)
)
SELECT * EXCLUDE (weighted, weight), weighted / weight AS weighted_share,
    -- Long division in integers: a double cannot tell apart the means of very large populations.
    row_number() OVER (
        PARTITION BY scope, world_zone, start_date
        ORDER BY weighted // weight DESC, weighted % weight * 1_000_000_000_000_000_000 // weight DESC,
            search_term = 'vpn', search_term
    ) AS rank
FROM sums
