"""DuckDB SQL equivalents of the final results of the queries in ``streams``."""

from flaretag.queries.deliveries_sql import RECORDS
from flaretag.queries.evaluation_sql import OVERVIEW_SERIES
from flaretag.queries.inputs_sql import (
    CLEANED,
    CLEANED_TEMPLATE,
    LABEL_SETS_TEMPLATE,
    LABELS,
    MESSAGE_WORDS,
    NUMBERED_REQUESTS,
    REQUEST_WORDS,
)
from flaretag.queries.text_sql import build_cleaned_tokens_sql
from flaretag.queries.vectors_sql import MEAN_VECTORS_TEMPLATE

CLEANED_DELIVERIES = f"""
WITH {RECORDS}, {LABELS}, {LABEL_SETS_TEMPLATE.format(categories="delivered_categories")},
{CLEANED_TEMPLATE.format(messages="delivered_messages")}
SELECT * FROM cleaned
"""

OVERVIEW_COUNTS = f"WITH {CLEANED} {OVERVIEW_SERIES}"

CLEANED_REQUEST_TOKENS = build_cleaned_tokens_sql(
    NUMBERED_REQUESTS, "query_text", "request_id"
)

REQUEST_VECTORS = f"""
WITH {NUMBERED_REQUESTS}, {MEAN_VECTORS_TEMPLATE.format(words=REQUEST_WORDS)}
SELECT request_id, known_words, vector FROM texts JOIN means USING (text_no)
"""

REQUEST_VOCABULARY = f"""
WITH {NUMBERED_REQUESTS},
corpus AS (SELECT word FROM (SELECT unnest({MESSAGE_WORDS}) AS word FROM messages) GROUP BY word HAVING count(*) >= 2)
SELECT word, count(*) AS occurrences, min(received_at) AS first_seen, word NOT IN (FROM corpus) AS is_new
FROM (SELECT received_at, unnest({REQUEST_WORDS}) AS word FROM texts)
WHERE word <> 'unk' GROUP BY word HAVING count(*) >= 2
"""

HOURLY_LABEL_COUNTS = """
SELECT to_timestamp(floor(epoch(scored_at) / 3600) * 3600) AS hour_start, model_name, label,
    count(DISTINCT prediction_id) AS predictions
FROM (SELECT *, unnest(flagged) AS label FROM prediction_log) WHERE label IS NOT NULL GROUP BY ALL
"""
