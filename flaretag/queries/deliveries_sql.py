"""DuckDB reference SQL for the queries in ``deliveries``. Assumes correctly quoted CSV files."""

from flaretag.queries.inputs_sql import (
    CLEANED_TEMPLATE,
    LABEL_SETS_TEMPLATE,
    LABELS,
    MESSAGE_TERMS,
)

# Split each file into fields with their trailing comma or newline, then number the records by counting newlines.
RECORDS = r"""
pieces AS (
    SELECT file_id, kind, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT file_id, kind, regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
            '(?:"(?:[^"]|"")*"|[^",\r\n]*)(?:,|\r?\n)') AS found
          FROM delivered_files)),
fields AS (
    SELECT file_id, kind, place, regexp_replace(piece, '(?:,|\r?\n)$', '') AS field,
        count(*) FILTER (ends_with(piece, chr(10))) OVER (PARTITION BY file_id ORDER BY place DESC)
            AS lines_left
    FROM pieces),
records AS (
    SELECT file_id, kind, row_number() OVER (PARTITION BY file_id ORDER BY lines_left DESC) AS record_no,
        list(nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            ORDER BY place) AS f
    FROM fields GROUP BY file_id, kind, lines_left HAVING count(*) > 1 OR min(field) <> ''),
verdicts AS (
    SELECT *, CASE WHEN record_no = 1 THEN 'header'
        WHEN len(f) <> CASE kind WHEN 'messages' THEN 4 ELSE 2 END THEN 'wrong_width'
        WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN 'good' ELSE 'bad_id' END AS verdict
    FROM records),
delivered_messages AS (
    SELECT file_id, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS message, f[3] AS original, f[4] AS genre
    FROM verdicts WHERE kind = 'messages' AND verdict = 'good'),
delivered_categories AS (
    SELECT file_id, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS categories
    FROM verdicts WHERE kind = 'categories' AND verdict = 'good')"""

DELIVERED_MESSAGES = f"WITH {RECORDS} SELECT * FROM delivered_messages"

DELIVERED_CATEGORIES = f"WITH {RECORDS} SELECT * FROM delivered_categories"

DELIVERED_FILE_AUDIT = f"""
WITH {RECORDS},
files AS (
    SELECT file_id, kind, min(file_id) OVER (PARTITION BY kind, csv_text) AS first_file_id,
        CASE kind WHEN 'messages' THEN ['id', 'message', 'original', 'genre'] ELSE ['id', 'categories'] END
            AS header
    FROM delivered_files WHERE kind IN ('messages', 'categories'))
SELECT file_id, kind, count(*) FILTER (verdict = 'header' AND f = header) = 1 AS header_ok,
    count(*) FILTER (verdict = 'good') AS good_records,
    count(*) FILTER (verdict = 'wrong_width') AS wrong_width,
    count(*) FILTER (verdict = 'bad_id') AS bad_id, first_file_id
FROM files LEFT JOIN verdicts USING (file_id, kind) GROUP BY file_id, kind, first_file_id
"""

MERGED_TABLE = f"""
WITH {RECORDS}, {LABELS},
all_messages AS (FROM messages UNION ALL SELECT * EXCLUDE (file_id) FROM delivered_messages),
all_categories AS (FROM categories UNION ALL SELECT * EXCLUDE (file_id) FROM delivered_categories),
{LABEL_SETS_TEMPLATE.format(categories="all_categories")}, {CLEANED_TEMPLATE.format(messages="all_messages")}
SELECT * FROM cleaned
"""

MERGED_TERM_STATISTICS = f"""
WITH {RECORDS},
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, message
    FROM (SELECT message FROM messages UNION ALL SELECT message FROM delivered_messages))
SELECT term, count(*) AS occurrences, count(DISTINCT text_no) AS documents,
    ln((1 + (SELECT count(*) FROM texts)) / (1 + count(DISTINCT text_no))) + 1 AS idf
FROM (SELECT text_no, unnest({MESSAGE_TERMS}) AS term FROM texts) GROUP BY term
"""
