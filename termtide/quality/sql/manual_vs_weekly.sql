WITH shared_days AS (
    SELECT manual.*, week.share,
        CASE WHEN week.share IS NOT NULL
            THEN least(end_date, week.start_date + 7) - greatest(manual.start_date, week.start_date)
        END AS days
    FROM newest_ranked AS manual
    LEFT JOIN weekly AS week
        ON week.country = manual.country AND week.search_term = manual.search_term
        AND week.start_date < end_date AND week.start_date + 7 > manual.start_date
    WHERE manual.start_date < end_date
        AND NOT (dayofweek(manual.start_date) = 0 AND end_date = manual.start_date + 7)
)
SELECT country, search_term, search_term_interest, start_date, end_date,
    coalesce(sum(days), 0)::BIGINT AS covered_days,
    sum(share::HUGEINT * days) / sum(days) AS weekly_estimate
FROM shared_days
GROUP BY ALL
