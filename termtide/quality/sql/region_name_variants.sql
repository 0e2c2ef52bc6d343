SELECT geoname, row_count,
    first_value(geoname) OVER (family ORDER BY row_count DESC, geoname) AS preferred_name
FROM (SELECT geoname, count(*) AS row_count FROM raw_interest GROUP BY ALL)
WINDOW family AS (PARTITION BY lower(regexp_replace(trim(geoname, ' '), ' +', ' ', 'g')))
QUALIFY count(*) OVER family > 1
