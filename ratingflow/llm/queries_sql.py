"""DuckDB SQL equivalents of the functions in ``queries`` that don't require a model, a vocabulary or XXH64."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
    scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM scores QUALIFY rank <= 5"""

_BENCHMARK_WORDS = r"""
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS} AS words, least(13, len(words)) AS n FROM benchmark),
    windows AS (
        SELECT item, n, array_to_string(words[i : i + n - 1], ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM items WHERE n > 0)),
    places AS (
        SELECT doc_id, i, array_to_string(words[i : i + n - 1], ' ') AS phrase
        FROM (SELECT *, unnest(range(1, len(words) - n + 2)) AS i FROM docs, (SELECT DISTINCT n FROM windows))),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_found, list_sort(list(DISTINCT item)) AS items
        FROM (SELECT doc_id, item, unnest(range(i, i + n)) AS word FROM places JOIN windows USING (phrase))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_found, 0) AS n_hit, coalesce(list_count(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGE_REMOVAL = r"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (
        SELECT doc_id, i, words[i] AS word, i + 49 <= len(words) AS fits, array_to_string(words[i:i + 49], ' ') AS ahead
        FROM (SELECT *, unnest(range(1, len(words) + 1)) AS i FROM docs)),
    ranked AS (SELECT doc_id, i, word, fits AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats FROM places),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS is_removed FROM ranked)
    SELECT doc_id, count(i) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

REPEATED_BYTE_REMOVAL = """
    WITH places AS (
        SELECT doc_id, i, bytes[i : i + 99] AS ahead
        FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS i FROM documents)),
    ranked AS (
        SELECT doc_id, i, hex(ahead[1:1]) AS byte,
               octet_length(ahead) = 100 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, i) > 1 AS repeats
        FROM places),
    marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 99 PRECEDING) AS is_removed FROM ranked),
    bounded AS (SELECT *, lag(is_removed, 1, false) OVER (PARTITION BY doc_id ORDER BY i) AS follows FROM marked)
    SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
           count(*) FILTER (is_removed AND NOT follows) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT is_removed), ''))) AS kept_sha256
    FROM documents LEFT JOIN bounded USING (doc_id) GROUP BY doc_id"""
