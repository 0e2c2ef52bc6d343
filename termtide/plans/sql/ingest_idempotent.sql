SELECT DISTINCT ON (geoname, start_date, end_date) *
FROM accepted ANTI JOIN raw_interest USING (geoname, start_date, end_date)
ORDER BY batch_date DESC, vpn DESC, hack DESC, cyber DESC, security DESC, wifi DESC
