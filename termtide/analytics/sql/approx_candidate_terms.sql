SELECT text AS candidate, count(*) AS searches
FROM all_searches
WHERE text <> '' AND text NOT IN (SELECT search_term FROM terms)
GROUP BY text
QUALIFY count(*) >= sum(count(*)) OVER () * 0.004::DOUBLE
