-- The counts and the fixed limits of queries.quality_rules, for DuckDB.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
each_word AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row, place, string_agg(word, ' ') OVER eight AS content
    FROM each_word
    WINDOW eight AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeated AS (SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY row, content) > 1),
covered AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, unnest(range(place, place + 8)) AS place FROM repeated)
    GROUP BY row
),
lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS n
    FROM (SELECT row, unnest(string_split(text, chr(10))) AS line FROM split)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY row
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row) LEFT JOIN lines USING (row)
