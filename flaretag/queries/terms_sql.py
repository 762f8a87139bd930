"""DuckDB SQL for the exact results that the queries in ``terms`` return or estimate."""

from flaretag.queries.inputs_sql import (
    CLEANED,
    MESSAGE_TERMS,
    MESSAGE_WORDS,
    NUMBERED_MESSAGES,
    REQUEST_TERMS,
)

VOCABULARY = f"""
texts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY id NULLS LAST, message) AS text_no, id, {MESSAGE_WORDS} AS found
    FROM messages),
words AS (SELECT text_no, unnest(found) AS word, generate_subscripts(found, 1) AS place FROM texts),
known AS (
    SELECT word, count(*) AS occurrences,
        CAST(row_number() OVER (ORDER BY count(*) DESC, min([text_no, place])) AS INT) AS idx,
        CAST(row_number() OVER (ORDER BY min([text_no, place])) AS INT) AS first_seen_idx
    FROM words WHERE word <> 'unk' GROUP BY word HAVING count(*) >= 2),
vocabulary AS (FROM known UNION ALL SELECT 'unk', count(*), 0, 0 FROM words ANTI JOIN known USING (word)),
indexed AS (SELECT text_no, place, coalesce(idx, 0) AS idx FROM words LEFT JOIN known USING (word))"""

_WEIGHTS = f"""
counts AS (
    SELECT text_no, term, count(*) AS n FROM (SELECT text_no, unnest({MESSAGE_TERMS}) AS term FROM texts)
    GROUP BY text_no, term),
fitted AS (
    SELECT term, count(*) AS documents, ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term),
weights AS (
    SELECT text_no, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY text_no)) AS weight
    FROM counts JOIN fitted USING (term))"""

WORD_COUNTS = f"""
WITH {VOCABULARY}
SELECT word, count(*) AS occurrences, count(DISTINCT text_no) AS texts FROM words GROUP BY word
"""

VOCABULARY_BY_FREQUENCY = (
    f"WITH {VOCABULARY} SELECT word, occurrences, idx FROM vocabulary"
)

VOCABULARY_BY_FIRST_SEEN = (
    f"WITH {VOCABULARY} SELECT word, occurrences, first_seen_idx AS idx FROM vocabulary"
)

INDEXED_TEXTS = f"""
WITH {VOCABULARY}
SELECT id, coalesce(list(idx ORDER BY place) FILTER (idx IS NOT NULL), []) AS indices
FROM texts LEFT JOIN indexed USING (text_no) GROUP BY text_no, id
"""

TERM_COUNTS = f"""
WITH {NUMBERED_MESSAGES}, {_WEIGHTS}
SELECT id, coalesce(list(term ORDER BY term) FILTER (n > 0), []) AS terms,
    coalesce(list(CAST(n AS INT) ORDER BY term) FILTER (n > 0), []) AS counts
FROM texts LEFT JOIN counts USING (text_no) GROUP BY text_no, id
"""

TERM_IDF = f"""
WITH {NUMBERED_MESSAGES}, {_WEIGHTS}
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INT) AS term_index, documents, idf FROM fitted
"""

MESSAGE_WEIGHTS = f"""
WITH {NUMBERED_MESSAGES}, {_WEIGHTS} SELECT id, term, weight FROM weights JOIN texts USING (text_no)
"""

REQUEST_WEIGHTS = f"""
WITH {NUMBERED_MESSAGES}, {_WEIGHTS},
asked AS (SELECT request_id, unnest({REQUEST_TERMS}) AS term FROM (SELECT DISTINCT * FROM requests))
SELECT request_id, term, sum(idf) / sqrt(sum(pow(sum(idf), 2)) OVER (PARTITION BY request_id)) AS weight
FROM asked JOIN fitted USING (term) GROUP BY request_id, term
"""

TOP_TERMS_PER_LABEL = f"""
WITH {CLEANED}, {_WEIGHTS},
sizes AS (
    SELECT label, sum(value) AS ones, sum(1 - value) AS zeros FROM cleaned_labels GROUP BY label),
scores AS (
    SELECT label, term, sum(weight * value) / ones - sum(weight * (1 - value)) / zeros AS score
    FROM weights JOIN cleaned_labels USING (text_no) JOIN sizes USING (label)
    WHERE zeros > 0 GROUP BY label, term, ones, zeros HAVING max(value) = 1)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY round(score, 9) DESC, term) AS INT) AS rank,
    term, score
FROM scores QUALIFY rank <= 20
"""

REQUEST_VOCABULARY_COVERAGE = f"""
WITH {NUMBERED_MESSAGES}, {_WEIGHTS},
asked AS (SELECT DISTINCT request_id, received_at, {REQUEST_TERMS} AS found FROM requests),
hits AS (
    SELECT request_id, count(*) AS known
    FROM (SELECT request_id, unnest(found) AS term FROM asked) JOIN fitted USING (term) GROUP BY request_id)
SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, count(*) AS requests,
    CAST(sum(len(found)) AS BIGINT) AS terms,
    CAST(sum(len(found) - coalesce(known, 0)) AS BIGINT) AS unknown_terms,
    unknown_terms / nullif(terms, 0) AS unknown_share, count(*) FILTER (known IS NULL) AS blind_requests
FROM asked LEFT JOIN hits USING (request_id) GROUP BY 1
"""

EXACT_VOCABULARY_SIZES = f"""
SELECT CASE grouping(name) WHEN 1 THEN 'all' ELSE 'genre' END AS scope, coalesce(name, '') AS genre,
    count(*) AS documents, coalesce(len(list_distinct(flatten(list(found)))), 0) AS distinct_terms
FROM (SELECT coalesce(genre, '') AS name, {MESSAGE_TERMS} AS found FROM messages) GROUP BY ROLLUP (name)
"""
