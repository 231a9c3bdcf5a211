"""Brute-force DuckDB SQL reference implementations of some of the corpus queries."""

BENCHMARK_LEAKS = r"""
WITH item_words AS (
    SELECT item_id, row_number() OVER () AS item, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM benchmark
), item_shingles AS (
    SELECT DISTINCT item_id, item, least(len(words), 5) AS width,
        array_to_string(words[place:place + 4], ' ') AS shingle
    FROM item_words, unnest(range(1, greatest(len(words) - 3, 2))) AS places(place) WHERE len(words) > 0
), doc_words AS (
    SELECT doc_id, width, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM documents, (SELECT DISTINCT width FROM item_shingles)
), doc_shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[p:p + width - 1], ' ') FOR p IN range(1, len(words) - width + 2)]) AS shingle
    FROM doc_words
), leaks AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM (SELECT *, count(*) OVER (PARTITION BY item) AS size FROM item_shingles) JOIN doc_shingles USING (shingle)
    GROUP BY doc_id, item_id, item, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
    list_sort(list_distinct(list(item_id))) AS item_ids
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, {_ASCII_LOWER.format("coalesce(text, '')")} AS normal FROM documents)
WINDOW equal AS (PARTITION BY normal)
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE doc_words AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER.format("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[p:p + 3], ' ') FOR p IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM doc_words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
