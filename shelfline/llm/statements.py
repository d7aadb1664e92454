"""Brute-force reference implementations in DuckDB SQL, used to validate some of the corpus queries."""

REPEATED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''
), ahead AS (
    SELECT doc_id, list(number) OVER next_three AS numbers, list(content) OVER next_three AS contents
    FROM filled WINDOW next_three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, numbers[1] AS opening, numbers[size] AS closing, contents[:size] AS run
    FROM (SELECT *, generate_subscripts(numbers, 1) AS size FROM ahead)
), later AS (
    SELECT * FROM runs WHERE len(run) = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^ \t\r]+')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, opening) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(opening, closing + 1)) AS number, true AS is_removed FROM later
), cleaned AS (
    SELECT doc_id, count(is_removed) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), item_starts AS (
    SELECT item_id, words, least(len(words), 13) AS width, unnest(range(1, len(words) - width + 2)) AS opening
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), text_starts AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS opening,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM item_starts) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(t.opening, t.opening + t.width)) AS word
    FROM text_starts t JOIN item_starts i ON phrase = array_to_string(words[i.opening:i.opening + i.width - 1], ' ')
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (doc_id) WHERE doc_id IS NOT NULL
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""
