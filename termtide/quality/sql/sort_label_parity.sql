WITH labelled AS (
    SELECT DISTINCT *, replace(search_term, 'vpn', '~~~~||vpn') AS sort_label FROM staged_interest
)
SELECT *,
    row_number() OVER (ranking ORDER BY search_term_interest DESC, sort_label) AS label_rank,
    row_number() OVER (ranking ORDER BY search_term_interest DESC, search_term = 'vpn', search_term)
        AS rule_rank
FROM labelled
WINDOW ranking AS (PARTITION BY country, start_date, end_date)
QUALIFY label_rank <> rule_rank
