WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, md5(whole) AS content,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), triples AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, triple) AS occurrences
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
            unnest(list_zip(words, words[2:], words[3:], true)) AS triple
        FROM texts
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM triples WHERE occurrences > 1)
    GROUP BY doc_id
), text_lines AS (
    SELECT *, coalesce(nullif(lower(regexp_replace(line, '[^\pL\pM]+', '', 'g')), ''), line) AS form
    FROM (SELECT doc_id, source, content, unnest(string_split(whole, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged_lines AS (
    SELECT doc_id, line,
        count(DISTINCT content) OVER (PARTITION BY source, form)
            > least(greatest(0.005 * count(DISTINCT content) OVER (PARTITION BY source), 5), 1000)
            AS is_removed
    FROM text_lines
), losses AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated_lines,
        count(*) FILTER (is_removed) AS lost_lines, sum(length(line)) FILTER (is_removed) AS lost_chars
    FROM judged_lines
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeated_lines, 0) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(lost_lines, 0) AS n_removed_lines,
        coalesce(lost_chars, 0)::BIGINT AS removed_chars,
        2 * removed_chars > length(whole) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed OR depleted) AS kept,
    n_removed_lines, removed_chars, depleted
FROM measures
