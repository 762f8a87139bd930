"""DuckDB SQL expressions and CTEs shared by the reference queries."""

WORDS = "regexp_extract_all(lower(coalesce({text}, '')), '[a-z0-9]+')"
TERMS = r"regexp_extract_all(lower(coalesce({text}, '')), '[\pL\pN_]{{2,}}')"

MESSAGE_WORDS = WORDS.format(text="message")
MESSAGE_TERMS = TERMS.format(text="message")
REQUEST_WORDS = WORDS.format(text="query_text")
REQUEST_TERMS = TERMS.format(text="query_text")

NUMBERED_MESSAGES = (
    "texts AS MATERIALIZED (SELECT row_number() OVER () AS text_no, * FROM messages)"
)
NUMBERED_REQUESTS = "texts AS (SELECT DISTINCT request_id AS text_no, * FROM requests)"

LABELS = """
first_items AS (
    SELECT string_split(categories, ';') AS items FROM categories WHERE categories <> ''
    ORDER BY id NULLS LAST, categories LIMIT 1),
label_names AS (
    SELECT split_part(item, '-', 1) AS label, row_number() OVER (ORDER BY min(place)) AS label_no
    FROM (SELECT unnest(items) AS item, generate_subscripts(items, 1) AS place FROM first_items)
    WHERE split_part(item, '-', 1) <> '' GROUP BY 1)"""

LABEL_SETS_TEMPLATE = """
label_rows AS MATERIALIZED (SELECT row_number() OVER () AS row_no, id, categories FROM {categories}),
label_items AS (SELECT row_no, unnest(string_split(categories, ';')) AS item FROM label_rows),
valid_rows AS (
    SELECT row_no, id, list(CAST(item = label || '-1' AS INT) ORDER BY label_no) AS label_values
    FROM label_items JOIN label_names ON split_part(item, '-', 1) = label JOIN label_rows USING (row_no)
    WHERE id IS NOT NULL GROUP BY row_no, id
    HAVING count(*) = (SELECT count(*) FROM label_names) AND count(DISTINCT label) = count(*)
        AND bool_and(item IN (label || '-0', label || '-1'))),
label_sets AS (SELECT DISTINCT id, label_values FROM valid_rows)"""

CLEANED_TEMPLATE = """
cleaned AS (
    SELECT DISTINCT id, nullif(message, '') AS message, nullif(original, '') AS original,
        nullif(genre, '') AS genre, label_values
    FROM {messages} JOIN label_sets USING (id))"""

LABEL_SETS = f"{LABELS}, {LABEL_SETS_TEMPLATE.format(categories='categories')}"

CLEANED = f"""{LABEL_SETS}, {CLEANED_TEMPLATE.format(messages="messages")},
texts AS MATERIALIZED (SELECT row_number() OVER () AS text_no, * FROM cleaned),
cleaned_labels AS (
    SELECT * FROM (
        SELECT text_no, message, genre, unnest(label_values) AS value,
            generate_subscripts(label_values, 1) AS label_no
        FROM texts) JOIN label_names USING (label_no))"""
