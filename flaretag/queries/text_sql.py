"""DuckDB SQL equivalents of the queries in ``text``. Stemming is not supported."""

from flaretag.queries.inputs_sql import (
    MESSAGE_WORDS,
    NUMBERED_MESSAGES,
    NUMBERED_REQUESTS,
    WORDS,
)

_URL_PATTERN = "'https?://[!$-_a-z]+'"

_CONTRACTIONS_SPLIT = """flatten(list_transform({words}, lambda word:
    CASE WHEN word IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
        THEN [word[:3], word[4:]] ELSE [word] END))"""

_TOKENS = """
tokens AS (
    SELECT text_no, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT text_no, {found} AS found FROM texts))"""

_LEMMA_PASS = """
{after} AS (
    SELECT text_no, coalesce(lemma, token) AS token, place
    FROM {before} LEFT JOIN (FROM lemma_lexicon WHERE pos = '{pos}') ON form = token)"""

_STAGES = ["tokens", "nouns", "verbs", "adjectives", "adverbs", "lemmas"]
_LEMMAS = ",".join(
    _LEMMA_PASS.format(before=input_cte, after=output_cte, pos=pos)
    for input_cte, output_cte, pos in zip(_STAGES, _STAGES[1:], "nvars")
)

_COLLECT_TOKENS = """
SELECT {key}, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens
FROM texts LEFT JOIN {tokens} USING (text_no) GROUP BY text_no, {key}"""

_WITHOUT_STOP_WORDS = "(FROM {tokens} WHERE token NOT IN (SELECT word FROM stop_words))"


def build_cleaned_tokens_sql(texts_cte: str, text_column: str, key_column: str) -> str:
    """Build SQL that runs the full lemmatizing pipeline on ``text_column`` of the row-numbered ``texts_cte``."""
    words_expr = WORDS.format(
        text=f"regexp_replace({text_column}, {_URL_PATTERN}, 'urlplaceholder', 'g')"
    )
    tokens_cte = _TOKENS.format(found=_CONTRACTIONS_SPLIT.format(words=words_expr))
    select_sql = _COLLECT_TOKENS.format(
        key=key_column, tokens=_WITHOUT_STOP_WORDS.format(tokens="lemmas")
    )
    return f"WITH {texts_cte}, {tokens_cte}, {_LEMMAS} {select_sql}"


EXTRACTED_URLS = f"""
SELECT id, CAST(generate_subscripts(found, 1) AS INT) AS url_no, unnest(found) AS url
FROM (SELECT id, regexp_extract_all(message, {_URL_PATTERN}) AS found FROM messages)
"""

REPLACED_URLS = f"""
SELECT id, regexp_replace(message, {_URL_PATTERN}, 'urlplaceholder', 'g') AS replaced,
    CAST(coalesce(len(regexp_extract_all(message, {_URL_PATTERN})), 0) AS INT) AS urls
FROM messages
"""

NORMALIZED_TEXT = """
SELECT id, trim(regexp_replace(lower(message), '[^a-z0-9]', ' ', 'g')) AS normalized FROM messages
"""

WORD_TOKENS = f"SELECT id, {_CONTRACTIONS_SPLIT.format(words=MESSAGE_WORDS)} AS tokens FROM messages"

LEMMATIZED_WORDS = f"""
WITH {NUMBERED_MESSAGES}, {_TOKENS.format(found=MESSAGE_WORDS)}, {_LEMMAS}
{_COLLECT_TOKENS.format(key="id", tokens="lemmas")}
"""

WORDS_WITHOUT_STOP_WORDS = f"""
SELECT id, tokens, CAST(len(found) - len(tokens) AS INT) AS removed
FROM (SELECT id, found, list_filter(found, lambda word: NOT list_contains(stops, word)) AS tokens
      FROM (SELECT id, {MESSAGE_WORDS} AS found, (SELECT coalesce(list(word), []) FROM stop_words) AS stops
            FROM messages))
"""

CLEANED_MESSAGE_TOKENS = build_cleaned_tokens_sql(NUMBERED_MESSAGES, "message", "id")

_WORDS_AND_SYMBOLS = (
    r"regexp_extract_all(query_text, '[\pL\pM\pN_]+|[^\pZ\x09-\x0D\x85]')"
)

LIGHT_TOKENS = f"""
WITH {NUMBERED_REQUESTS}, {_TOKENS.format(found=_WORDS_AND_SYMBOLS)},
{_LEMMA_PASS.format(before="tokens", after="nouns", pos="n")},
lowered AS (SELECT text_no, trim(lower(token), ' ') AS token, place FROM nouns)
{_COLLECT_TOKENS.format(key="request_id", tokens="lowered")}
"""
