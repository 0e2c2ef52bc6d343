SELECT country, search_term, count(*) AS weeks, avg(share) AS mean_share,
    stddev_samp(share) AS share_stddev,
    CASE WHEN count(*) > 1 THEN regr_slope(share, (start_date - DATE '2020-01-05') / 7) END
        AS slope_per_week
FROM weekly
WHERE share IS NOT NULL
GROUP BY country, search_term
