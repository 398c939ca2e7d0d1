"""Reference implementations of selected reports in plain DuckDB SQL, not designed to scale.

The queries read the input tables as views. Tests compare their results with the report output.
"""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS_SQL = rf"""
WITH urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_ASCII}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
matched AS (
    SELECT *,
           [site FOR site IN ['www.example.com/en/', 'example.com/en/', 'net/es/', 'net/fr/', 'com/']
            IF ends_with('.' || host, '.' || split_part(site, '/', 1))
               AND starts_with(path, site[instr(site, '/'):])][1] AS rule,
           [mark FOR mark IN ['/cart/*/checkout^', '/banner/*.gif^', '/wp-login.php^', '/wp-admin/', '^casino^',
                              '^adult^', '^pills^', '^poker^', '^bets^', '^porn^', '^spam^', '^ads^', '^xxx^']
            IF regexp_matches(translate(host || path, {_LOWER_ASCII}),
                              replace(replace(replace(mark, '.', '\.'), '*', '.*'), '^', '(^|$|[^a-z0-9])'), 's')
           ][1] AS first_mark
    FROM urls
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('www.example.com/en/', 'com/') OR coalesce(rule, first_mark) IS NULL THEN 'allow'
            ELSE 'block' END AS verdict,
       CASE WHEN rule IS NULL THEN first_mark END AS pattern
FROM matched
"""

QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
),
measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
           len([place FOR place IN range(1, len(words)) IF words[place] = words[place + 1]]) AS n_doubled,
           strlen(array_to_string(lines, '')) AS line_bytes,
           strlen(array_to_string(list_distinct(lines), '')) AS distinct_line_bytes,
           len(regexp_extract_all(whole, '[A-Z]')) AS n_capitals, len(regexp_extract_all(whole, '[a-z]')) AS n_small,
           len(regexp_extract_all(whole, '[[:digit:][:punct:]]')) AS n_not_letters
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT (base_failed OR 10 * (line_bytes - distinct_line_bytes) > 3 * line_bytes OR 10 * n_symbols > n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words OR n_capitals > n_small
            OR 2 * n_not_letters > word_chars OR 100 * n_doubled > 30 * n_words) AS kept
FROM measures
"""

# Omits the spans column because SQL does not expose match offsets.
BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(translate(coalesce(text, ''), {_LOWER_ASCII}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
),
phrases AS (
    SELECT is_item, id, place, n, string_agg(word, ' ') OVER ahead || ' ' AS phrase, word
    FROM (SELECT is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
occurrences AS (
    SELECT d.id, i.id AS item_id, d.place, 13 AS n
    FROM phrases d JOIN phrases i USING (phrase) WHERE NOT d.is_item AND i.is_item AND i.place + 12 <= i.n
    UNION ALL
    SELECT d.id, i.id, d.place, i.n
    FROM phrases d JOIN phrases i USING (word)
    WHERE NOT d.is_item AND i.is_item AND i.place = 1 AND i.n < 13 AND starts_with(d.phrase, i.phrase)
),
hits AS (
    SELECT id, count(DISTINCT covered) AS n_covered, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + n)) AS covered FROM occurrences) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
