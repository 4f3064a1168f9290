"""Brute-force DuckDB reference queries that the tests use to validate the output of some corpus jobs."""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE split AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS overlap
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT source, target FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
        WHERE 100 * overlap >= 90 * (a.size + b.size - overlap)),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM sizes
        UNION SELECT doc_id, target FROM reach JOIN links ON source = reached)
    SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

# DuckDB has no CRC-32 function, so compute it bit by bit over the id's digits using the standard polynomial.
_ID_CHECKSUM_EXPR = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit) >> place & 1)::BIGINT FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda state, next_bit: xor(state >> 1, xor(state & 1, next_bit) * 3988292384), 4294967295))"""

BASELINE_LIKELIHOODS = f"""
    WITH folds AS MATERIALIZED (SELECT doc_id, text, {_ID_CHECKSUM_EXPR} % 10 = 0 AS held_out FROM documents),
    tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, 'end of text')) AS token FROM folds),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
           (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(seen, 0) + 0.1) / (SELECT sum(seen) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out"""
