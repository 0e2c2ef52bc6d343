WITH leaders AS (
    SELECT country, search_term, start_date,
        start_date
            - 7 * row_number() OVER (PARTITION BY country, search_term ORDER BY start_date)::INTEGER
            AS spell
    FROM weekly
    WHERE rank = 1
),
spells AS (
    SELECT country, search_term, min(start_date) AS spell_start, max(start_date) + 7 AS spell_end,
        count(*) AS weeks
    FROM leaders
    GROUP BY country, search_term, spell
)
SELECT spells.*, before.search_term AS previous_leader
FROM spells
LEFT JOIN leaders AS before ON before.country = spells.country AND before.start_date = spell_start - 7
