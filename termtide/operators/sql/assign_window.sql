SELECT geoname,
    count(*) FILTER (text = 'vpn') AS vpn,
    count(*) FILTER (text = 'hack') AS hack,
    count(*) FILTER (text = 'cyber') AS cyber,
    count(*) FILTER (text = 'security') AS security,
    count(*) FILTER (text = 'wifi') AS wifi,
    windows.start_date, end_date
FROM searches
JOIN (SELECT DISTINCT start_date, end_date FROM requests WHERE status = 'manual') AS windows
    ON searched_at >= windows.start_date AND searched_at < end_date
GROUP BY ALL
