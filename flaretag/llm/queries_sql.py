"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one, usable other
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.9),
reached(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id, min(other_id) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

HARD_NEGATIVES = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS has_label,
        CAST(list_inner_product(anchor.vector, other.vector) AS BIGINT) AS score
    FROM usable anchor, usable other WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id),
positives AS (
    FROM scores WHERE has_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, positives.vec_id AS positive_id,
    CAST(row_number() OVER (
        PARTITION BY anchor_id, positives.vec_id ORDER BY negatives.score DESC, negatives.vec_id) AS INT) AS rank,
    negatives.vec_id AS negative_id, positives.score AS positive_score, negatives.score AS negative_score
FROM positives JOIN scores negatives USING (anchor_id)
WHERE NOT negatives.has_label AND 100 * negatives.score BETWEEN 30 * positives.score AND 90 * positives.score
QUALIFY rank <= 10
"""

PHRASE_COLLOCATIONS = r"""
WITH lowered AS (
    SELECT coalesce(lang, 'und') AS lang,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM lowered),
runs AS (
    SELECT lang, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda at_word: words[at_word : at_word + size - 1])) AS words
    FROM pieces, range(1, 6) sizes(size)),
counts AS MATERIALIZED (SELECT lang, size, words, count(*) AS f FROM runs GROUP BY ALL),
totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS MATERIALIZED (SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE size > 1 AND f >= 100),
kept AS (
    FROM candidates inside WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = inside.lang AND longer.size > inside.size AND longer.f >= inside.f
            AND contains(' ' || longer.phrase || ' ', ' ' || inside.phrase || ' '))),
cuts AS (SELECT *, unnest(range(1, size)) AS k FROM kept),
scored AS (
    SELECT cuts.lang, phrase, cuts.f AS a, head.f AS l, rest.f AS r, n,
        CAST(1000 * CAST(cuts.f AS HUGEINT) * n // (CAST(head.f AS HUGEINT) * rest.f) AS BIGINT) AS score
    FROM cuts JOIN totals USING (lang)
        JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1 : k]
        JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
