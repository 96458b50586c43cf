"""Reference DuckDB SQL for the deterministic corpus jobs. These queries are not meant to scale."""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines WHERE content <> ''
),
stretches AS (
    SELECT doc_id, place - back AS start, size, list(content ORDER BY place) AS contents,
           min(number) AS first_line, max(number) AS last_line
    FROM (
        SELECT *, unnest(range(size)) AS back FROM (SELECT *, unnest([1, 2, 3]) AS size FROM filled)
    )
    GROUP BY doc_id, start, size
    HAVING count(*) = size AND (size = 3 OR sum(len(regexp_extract_all(content, '[^ ]+'))) >= 50)
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS goes
    FROM (
        SELECT * FROM stretches
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, start) > 1
    )
),
words AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY number, in_line) AS place
    FROM (
        SELECT doc_id, number, generate_subscripts(parts, 1) AS in_line, unnest(parts) AS spaced
        FROM (SELECT *, regexp_extract_all(line, '\S+\s*') AS parts FROM lines)
    )
),
passages AS (
    SELECT doc_id, place, string_agg(regexp_extract(spaced, '\S+'), ' ') OVER onwards AS passage
    FROM words
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER onwards = 50
),
cut_words AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, true AS cut
    FROM (
        SELECT * FROM passages
        QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
    )
),
thinned AS (
    SELECT doc_id, number, true AS touched,
           string_agg(spaced, '' ORDER BY place) FILTER (cut IS NULL) AS rest
    FROM words LEFT JOIN cut_words USING (doc_id, place)
    GROUP BY doc_id, number HAVING count(cut) > 0
),
edited AS (
    SELECT doc_id, number,
           CASE WHEN goes THEN NULL WHEN touched THEN regexp_extract(line, '^\s*') || rest
                ELSE line END AS kept
    FROM lines LEFT JOIN removed USING (doc_id, number) LEFT JOIN thinned USING (doc_id, number)
),
results AS (
    SELECT doc_id, coalesce(string_agg(kept, chr(10) ORDER BY number), '') AS left_over,
           count(*) - count(kept) AS lost_lines
    FROM edited GROUP BY doc_id
)
SELECT doc_id, left_over AS text, coalesce(lost_lines, 0) AS removed_lines,
       coalesce(length(documents.text) - length(left_over), 0) AS removed_chars
FROM documents LEFT JOIN results USING (doc_id)"""

NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT vec_id, [coalesce(x > 0 AND NOT isnan(x), false)::INT FOR x IN embedding] AS bits,
           array_to_string(bits, '') AS code
    FROM embeddings WHERE len(embedding) > 0
)
SELECT query.vec_id AS query_id,
       (row_number() OVER (
           PARTITION BY query.vec_id ORDER BY hamming(query.code, other.code), other.vec_id
       ))::INT AS rank,
       other.vec_id, hamming(query.code, other.code)::INT AS distance
FROM codes query JOIN codes other ON length(query.code) = length(other.code)
WHERE query.vec_id % 20 = 0 QUALIFY rank <= 10"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(CASE
               WHEN len(words) >= 5 THEN [words[i : i + 4] FOR i IN range(1, len(words) - 3)]
               WHEN len(words) > 0 THEN [words]
               ELSE [[coalesce(text, '')]] END) AS shingles
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, class_id, count(*) - 1 AS n_links
FROM links
JOIN (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id, class_id"""

URL_VERDICTS_SQL = """
WITH rules (rule_host, rule_path, action) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
