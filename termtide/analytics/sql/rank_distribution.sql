WITH standings AS (
    SELECT *, count(*) OVER (PARTITION BY country, start_date, share) > 1 AS tied FROM weekly
)
SELECT start_date, search_term, place AS rank,
    count(*) FILTER (standings.rank = place) AS regions,
    count(*) FILTER (standings.rank = place AND tied) AS tied_regions,
    regions / count(*) AS region_fraction
FROM standings, generate_series(1, 5) AS places(place)
GROUP BY start_date, search_term, place
