WITH
-- The tracked terms, numbered in the order in which they win ties.
terms(search_term, tie_order) AS (
    VALUES ('cyber', 1), ('hack', 2), ('security', 3), ('wifi', 4), ('vpn', 5)
),

-- Raw: one pull per key and day, and the newest pull per key.
daily AS (
    SELECT DISTINCT ON (geoname, start_date, end_date, batch_date) *
    FROM raw_interest
    ORDER BY vpn DESC, hack DESC, cyber DESC, security DESC, wifi DESC
),
newest AS (
    SELECT DISTINCT ON (geoname, start_date, end_date) * FROM daily ORDER BY batch_date DESC
),

-- The same pulls as long rows with their ranks.
daily_ranked AS (
    SELECT geoname AS country, search_term, search_term_interest, start_date, end_date,
        row_number() OVER (
            PARTITION BY geoname, start_date, end_date, batch_date
            ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
        ) AS rank,
        batch_date
    FROM daily
    UNPIVOT INCLUDE NULLS (search_term_interest FOR search_term IN (vpn, hack, cyber, security, wifi))
),
newest_ranked AS (
    SELECT * FROM daily_ranked
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY country, start_date, end_date)
),
weekly AS (
    SELECT country, search_term, search_term_interest AS share, start_date, rank
    FROM newest_ranked
    WHERE dayofweek(start_date) = 0 AND end_date = start_date + 7
),

-- Staging with today's ranks.
staged_ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY country, start_date, end_date
            ORDER BY search_term_interest DESC, search_term = 'vpn', search_term
        ) AS rank
    FROM staged_interest
),

-- Waiting snapshot rows with their parsed dates, and those that may enter raw.
stamped AS (
    SELECT *,
        try_cast(regexp_extract(extract_start, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS first_day,
        try_cast(regexp_extract(extract_end, '^\d{4}-\d\d?-\d\d?$') AS DATE) AS last_day,
        CASE WHEN year(first_day) > 0 THEN first_day END AS start_date,
        CASE WHEN year(last_day) > 0 THEN last_day END AS end_date,
        pulled_at::DATE AS batch_date
    FROM snapshot_rows
),
accepted AS (
    SELECT geoname, vpn, hack, cyber, security, wifi, start_date, end_date, batch_date
    FROM stamped
    WHERE geoname IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
),

-- Each search once, with its normalized text and its week.
all_searches AS (
    SELECT DISTINCT *,
        lower(trim(query_text, ' ')) AS text,
        searched_at::DATE - dayofweek(searched_at)::INTEGER AS start_date
    FROM search_log
),
searches AS (
    SELECT * FROM all_searches WHERE geoname IS NOT NULL AND searched_at IS NOT NULL
),
search_counts AS (
    SELECT geoname, start_date, search_term, tie_order,
        count(*) FILTER (text = search_term) AS searches,
        sum(count(*) FILTER (text = search_term)) OVER (PARTITION BY geoname, start_date) AS volume
    FROM searches, terms
    GROUP BY geoname, start_date, search_term, tie_order
),
search_ranks AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY geoname, start_date ORDER BY search_term_interest DESC, tie_order
        ) AS rank
    FROM (
        SELECT *, round(100 * searches / greatest(volume, 1))::BIGINT AS search_term_interest
        FROM search_counts
    )
),

-- Run requests with their status. Of a repeated JSON key the last counts.
request_settings AS (
    SELECT run_id, setting.key, arg_max_null(setting.value ->> '$', setting.id) AS text
    FROM run_requests, json_each(CASE WHEN json_valid(conf) THEN conf END) AS setting
    GROUP BY ALL
),
request_dates AS (
    SELECT run_id, key, text,
        CASE WHEN text NOT LIKE '0000%'
            THEN try_cast(regexp_extract(text, '^\d{4}-\d\d?-\d\d?$') AS DATE)
        END AS day
    FROM request_settings
),
requests AS (
    SELECT request.run_id, triggered_at, first.day AS start_date, last.day AS end_date,
        CASE
            WHEN coalesce(conf, '') = '' THEN 'scheduled'
            WHEN NOT json_valid(conf) THEN 'bad_json'
            WHEN json_type(conf) <> 'OBJECT' THEN 'bad_json'
            WHEN len(json_keys(conf)) = 0 THEN 'scheduled'
            WHEN first.text IS NULL OR last.text IS NULL THEN 'missing_date'
            WHEN first.day IS NULL OR last.day IS NULL THEN 'bad_date'
            WHEN first.day >= last.day THEN 'bad_order'
            ELSE 'manual'
        END AS status
    FROM run_requests AS request
    LEFT JOIN request_dates AS first ON first.run_id = request.run_id AND first.key = 'start_date'
    LEFT JOIN request_dates AS last ON last.run_id = request.run_id AND last.key = 'end_date'
),

-- The lines of the landed CSV files, their fields, and the reason for which each is refused.
csv_lines AS (
    SELECT file_name, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no,
        lines[1] = 'geoName,vpn,hack,cyber,security,wifi,start_date,end_date,batch_date' AS headed
    FROM (
        SELECT file_name, regexp_split_to_array(coalesce(file_text, ''), '\r?\n') AS lines
        FROM snapshot_files
    )
),
csv_records AS (
    SELECT *,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written,
        [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN written
        ] AS fields
    FROM csv_lines
    WHERE CASE WHEN headed THEN line_no > 1 AND line_text <> '' ELSE line_no = 1 END
),
csv_judged AS (
    SELECT *,
        CASE
            WHEN NOT headed THEN 'header'
            WHEN len(fields) <> 9 OR array_to_string(written, ',') <> line_text THEN 'fields'
            WHEN fields[1] = '' THEN 'region'
            WHEN len([1 FOR share IN fields[2:6] IF regexp_full_match(share, '(-?\d{1,18})?')]) < 5
                THEN 'share'
            WHEN len([
                1 FOR day IN fields[7:9]
                IF regexp_full_match(day, '\d{4}-\d\d?-\d\d?') AND year(try_cast(day AS DATE)) > 0
            ]) < 3 THEN 'date'
        END AS reason
    FROM csv_records
)
