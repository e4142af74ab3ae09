"""Brute-force DuckDB reference SQL for the deduplication and audit queries."""

WORDS_CTE = r"""
words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
)"""

# Connected components of `links`, which must be symmetric. Traversal starts only from local minima.
REACHABLE_CTE = """
reached(id, root) AS (
    SELECT a, a FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, root FROM reached JOIN links ON a = id
),
roots AS (SELECT id, min(root) AS root FROM reached GROUP BY id),
counts AS (SELECT a AS id, count(*) AS n FROM links GROUP BY a)"""

SUBSTRING_DEDUP = f"""
WITH {WORDS_CTE},
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER run AS passage, count(*) OVER run AS n
    FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE n = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE {WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) s
    FROM words WHERE len(w) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y ON x.s = y.s AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.n, y.n
    HAVING 5 * count(*) >= 4 * (x.n + y.n - count(*))
),
{REACHABLE_CTE}
SELECT doc_id, coalesce(root, doc_id) AS class_id, coalesce(n, 0) AS n_links
FROM documents LEFT JOIN roots ON roots.id = doc_id LEFT JOIN counts ON counts.id = doc_id
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
pairs AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b, x.v AS u, y.v
    FROM usable x JOIN usable y
      ON x.label = y.label AND len(x.v) = len(y.v) AND x.vec_id <> y.vec_id
),
links AS (SELECT a, b FROM pairs WHERE list_cosine_similarity(u, v) >= 0.93),
{REACHABLE_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(root, vec_id) AS component_id,
       vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON roots.id = vec_id LEFT JOIN counts ON counts.id = vec_id
"""

SOURCE_AUDIT = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
),
terms AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT lang, term, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang) AS q
    FROM (SELECT lang, term, count(*)::HUGEINT + 1 AS n FROM terms
          GROUP BY ALL HAVING count(DISTINCT doc) >= 3)
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang, source) AS p
    FROM (SELECT lang, source, term, q, count(doc)::HUGEINT + 1 AS n
          FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang)
          LEFT JOIN terms USING (lang, source, term) GROUP BY ALL)
),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b
      ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source != b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 1 AND p > q
)
SELECT * REPLACE (value::BIGINT AS value),
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
