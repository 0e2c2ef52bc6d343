WITH standings AS (
    SELECT country, start_date, list(search_term ORDER BY rank) AS names,
        list(share ORDER BY rank) AS shares
    FROM weekly
    GROUP BY country, start_date
    QUALIFY start_date = max(start_date) OVER (PARTITION BY country)
)
SELECT country, start_date, names[1] AS term_1, names[2] AS term_2, names[3] AS term_3,
    names[4] AS term_4, names[5] AS term_5, list_position(names, 'vpn')::BIGINT AS vpn_rank,
    shares[1] - shares[2] AS lead_margin
FROM standings
