SELECT search_id, geoname, search_term, start_date, start_date + 7 AS end_date
FROM searches
LEFT JOIN terms ON text = search_term
