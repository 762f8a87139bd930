"""DuckDB reference SQL for the queries in ``embeddings`` that do not use random sampling."""

from flaretag.queries.terms_sql import VOCABULARY

SAMPLING_TABLE = f"""
WITH {VOCABULARY}
SELECT word, idx, least(1, sqrt(1e-5 * (r * (ln(r) + 0.577) + 0.5 - 1 / (12 * r)))) AS keep_probability
FROM (SELECT *, CAST(greatest(idx, 1) AS DOUBLE) AS r FROM vocabulary)
"""

SKIPGRAM_PAIR_COUNTS = f"""
WITH {VOCABULARY},
around AS (
    SELECT text_no, idx AS center, place + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS place FROM indexed)
SELECT center, idx AS context, count(*) AS pairs
FROM around JOIN indexed USING (text_no, place) WHERE center > 0 AND idx > 0 GROUP BY center, idx
"""
