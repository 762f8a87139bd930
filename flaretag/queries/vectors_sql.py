"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``vectors``."""

from flaretag.queries.inputs_sql import (
    CLEANED,
    MESSAGE_WORDS,
    NUMBERED_MESSAGES,
    NUMBERED_REQUESTS,
    REQUEST_WORDS,
)

_UNIT_VECTORS = """
units AS (
    SELECT word, norm, list_transform(v, lambda x: CASE WHEN norm > 0 THEN x / norm ELSE 0 END) AS unit_vector
    FROM (SELECT word, CAST(vector AS DOUBLE[]) AS v, sqrt(list_dot_product(v, v)) AS norm FROM word_vectors))"""

MEAN_VECTORS_TEMPLATE = """
entries AS (
    SELECT text_no, CAST(unnest(vector) AS DOUBLE) AS x, generate_subscripts(vector, 1) AS axis
    FROM (SELECT text_no, unnest({words}) AS word FROM texts) JOIN word_vectors USING (word)),
means AS (
    SELECT text_no, CAST(coalesce(max(n), 0) AS INT) AS known_words,
        coalesce(list(x ORDER BY axis) FILTER (n > 0), list_resize([0e0], 100, 0e0)) AS vector
    FROM texts LEFT JOIN (SELECT text_no, axis, avg(x) AS x, count(*) AS n FROM entries GROUP BY ALL)
        USING (text_no)
    GROUP BY text_no)"""

_SEARCHES = f"""{_UNIT_VECTORS},
listed AS (
    SELECT query_id, unnest(positive_words) AS word, 1 AS sign FROM similarity_queries
    UNION ALL SELECT query_id, unnest(negative_words), -1 FROM similarity_queries),
statuses AS (
    SELECT query_id, topn,
        CASE WHEN count(sign) = 0 THEN 'empty' WHEN count(norm) < count(sign) THEN 'unknown_word' ELSE 'ok' END
            AS status
    FROM similarity_queries LEFT JOIN listed USING (query_id) LEFT JOIN units USING (word) GROUP BY ALL),
combined AS (
    SELECT query_id, list(x ORDER BY axis) AS v, sqrt(sum(x * x)) AS size
    FROM (SELECT query_id, axis, avg(CASE WHEN norm >= 1e-12 THEN sign * x ELSE 0 END) AS x
          FROM (SELECT query_id, sign, norm, unnest(unit_vector) AS x, generate_subscripts(unit_vector, 1) AS axis
                FROM listed JOIN units USING (word))
          GROUP BY query_id, axis)
    GROUP BY query_id),
searches AS (
    SELECT query_id, topn, status, CASE WHEN status = 'ok'
        THEN list_transform(v, lambda x: CASE WHEN size >= 1e-12 THEN x / size ELSE 0 END) END AS vector
    FROM statuses LEFT JOIN combined USING (query_id))"""

KNOWN_WORDS = f"""
WITH {NUMBERED_REQUESTS},
tokens AS (
    SELECT text_no, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT text_no, {REQUEST_WORDS} AS found FROM texts))
SELECT request_id, coalesce(list(word ORDER BY place) FILTER (word IS NOT NULL), []) AS tokens,
    CAST(count(token) - count(word) AS INT) AS unknown_words
FROM texts LEFT JOIN tokens USING (text_no) LEFT JOIN word_vectors ON word = token GROUP BY request_id
"""

UNIT_WORD_VECTORS = f"WITH {_UNIT_VECTORS} SELECT * FROM units"

QUERY_VECTORS = f"WITH {_SEARCHES} SELECT query_id, status, vector FROM searches"

MOST_SIMILAR_WORDS = f"""
WITH {_SEARCHES},
scores AS (
    SELECT query_id, topn, word, list_dot_product(vector, unit_vector) AS score
    FROM (FROM searches WHERE status = 'ok') JOIN units ON word <> 'unk')
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, word) AS INT) AS rank,
    word, score
FROM scores ANTI JOIN listed USING (query_id, word) QUALIFY rank <= coalesce(topn, 10)
"""

MESSAGE_VECTORS = f"""
WITH {NUMBERED_MESSAGES}, {MEAN_VECTORS_TEMPLATE.format(words=MESSAGE_WORDS)}
SELECT id, message, known_words, vector FROM texts JOIN means USING (text_no)
"""

LABEL_NEAREST_WORDS = f"""
WITH {CLEANED}, {MEAN_VECTORS_TEMPLATE.format(words=MESSAGE_WORDS)}, {_UNIT_VECTORS},
gaps AS (
    SELECT label, axis, avg(x) FILTER (value = 1) - avg(x) FILTER (value = 0) AS x
    FROM (SELECT text_no, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis FROM means)
    JOIN cleaned_labels USING (text_no) GROUP BY label, axis),
directions AS (SELECT label, list(x ORDER BY axis) AS v, sqrt(sum(x * x)) AS size FROM gaps GROUP BY label),
scores AS (
    SELECT label, word, list_dot_product(v, unit_vector) / size AS score
    FROM (FROM directions WHERE size >= 1e-12) JOIN units ON word <> 'unk')
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY round(score, 9) DESC, word) AS INT) AS rank,
    word, score
FROM scores QUALIFY rank <= 10
"""
