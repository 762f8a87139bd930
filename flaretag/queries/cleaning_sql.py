"""DuckDB reference SQL for the queries in ``cleaning``."""

from flaretag.queries.inputs_sql import CLEANED, LABEL_SETS, LABELS

_ITEM_VALUE = "CAST(nullif(regexp_extract(item, '^[^-]*-([0-9]{1,9})$', 1), '') AS INT)"

_GENRE_FLAGS = """list_transform(
    (SELECT coalesce(list(DISTINCT genre ORDER BY genre), []) FROM {table} WHERE genre <> ''),
    lambda known: CAST(known IS NOT DISTINCT FROM genre AS INT))"""

LABEL_VALUES_LONG = f"""
SELECT id, CAST(item_no AS INT) AS item_no, split_part(item, '-', 1) AS name, {_ITEM_VALUE} AS value
FROM (SELECT id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
      FROM (SELECT id, string_split(categories, ';') AS items FROM categories WHERE categories <> ''))
"""

LABEL_NAME_CENSUS = f"""
WITH {LABEL_SETS}
SELECT name, CAST(any_value(label_no) AS INT) AS label_no, count(DISTINCT row_no) AS source_rows,
    count(*) FILTER (item = name || '-0') AS zeros, count(*) FILTER (item = name || '-1') AS ones,
    count(*) FILTER (item NOT IN (name || '-0', name || '-1')) AS other_items
FROM (SELECT *, split_part(item, '-', 1) AS name FROM label_items) LEFT JOIN label_names ON name = label
WHERE name <> '' GROUP BY name
"""

INVALID_LABEL_ROWS = f"""
WITH {LABEL_SETS},
expected AS (
    SELECT row_no, unnest((SELECT list(label) FROM label_names)) AS label FROM label_rows),
faults AS (
    SELECT e.row_no, label, CASE
        WHEN count(item) > 1 THEN 1
        WHEN count(item) = 0 THEN 2
        WHEN regexp_full_match(min(item), '[^-]*-[0-9]+')
            AND ltrim(split_part(min(item), '-', 2), '0') NOT IN ('', '1') THEN 3
        WHEN min(item) NOT IN (label || '-0', label || '-1') THEN 4 END AS fault
    FROM expected e LEFT JOIN label_items i ON e.row_no = i.row_no AND split_part(item, '-', 1) = label
    GROUP BY e.row_no, label),
gravest AS (
    SELECT row_no, label, fault FROM faults JOIN label_names USING (label) WHERE fault IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY fault, label_no) = 1)
SELECT id, categories,
    CASE WHEN id IS NULL THEN 'no_id' WHEN coalesce(categories, '') = '' THEN 'empty'
        ELSE ['repeated', 'missing', 'above_one', 'bad_value'][fault] END AS reason,
    CASE WHEN id IS NOT NULL AND categories <> '' THEN label END AS label
FROM label_rows LEFT JOIN gravest USING (row_no) WHERE reason IS NOT NULL
"""

CONFLICTING_LABEL_SETS = f"""
WITH {LABEL_SETS},
disputes AS (
    SELECT id, label_no, count(*) AS label_sets
    FROM (SELECT id, unnest(label_values) AS value, generate_subscripts(label_values, 1) AS label_no
          FROM label_sets)
    GROUP BY id, label_no HAVING count(DISTINCT value) = 2)
SELECT id, label_sets, list(label ORDER BY label_no) AS disputed
FROM disputes JOIN label_names USING (label_no) GROUP BY id, label_sets
"""

JOIN_COVERAGE = """
SELECT coalesce(m.n, 0) AS message_rows, coalesce(c.n, 0) AS label_rows, count(*) AS ids,
    CAST(sum(coalesce(m.n, 0) * coalesce(c.n, 1)) AS BIGINT) AS joined_rows
FROM (SELECT id, count(*) AS n FROM messages WHERE id IS NOT NULL GROUP BY id) m
FULL JOIN (SELECT id, count(*) AS n FROM categories WHERE id IS NOT NULL GROUP BY id) c USING (id)
GROUP BY 1, 2
"""

CLEANING_ROW_COUNTS = f"""
WITH {CLEANED}
SELECT *, valid_rows - cleaned_rows AS duplicates_before, CAST(0 AS BIGINT) AS duplicates_after
FROM (SELECT (SELECT count(*) FROM messages) AS message_rows,
    (SELECT count(*) FROM categories) AS label_rows,
    (SELECT count(*) FROM messages LEFT JOIN categories USING (id)) AS joined_rows,
    (SELECT count(*) FROM messages JOIN valid_rows USING (id)) AS valid_rows,
    (SELECT count(*) FROM cleaned) AS cleaned_rows)
"""

DUPLICATE_MESSAGES = """
SELECT *, all_rows - distinct_rows AS surplus_rows
FROM (SELECT count(*) AS all_rows,
        count(DISTINCT (id, nullif(message, ''), nullif(original, ''), nullif(genre, ''))) AS distinct_rows
      FROM messages)
"""

GENRE_ONE_HOT = f"""
SELECT id, message, original, {_GENRE_FLAGS.format(table="messages")} AS genre_flags FROM messages
"""

GENRE_COUNTS = f"""
WITH {CLEANED}
SELECT genre, count(message) AS messages FROM cleaned WHERE genre IS NOT NULL GROUP BY genre
"""

LABEL_COUNTS = f"""
WITH {CLEANED}
SELECT label, count(*) FILTER (value = 1) AS positives
FROM label_names LEFT JOIN cleaned_labels USING (label) GROUP BY label
"""

GENRE_LABEL_COUNTS = f"""
WITH {CLEANED}
SELECT genre, label, count(*) AS cleaned_rows, count(message) AS messages,
    count(*) FILTER (value = 1) AS positives, avg(value) AS share
FROM cleaned_labels WHERE genre IS NOT NULL GROUP BY genre, label
"""

LABEL_COOCCURRENCE = f"""
WITH {CLEANED}
SELECT *, both_rows / nullif(a_rows, 0) AS share
FROM (SELECT a.label AS label_a, b.label AS label_b,
        (SELECT count(*) FROM cleaned WHERE label_values[a.label_no] = 1) AS a_rows,
        (SELECT count(*) FROM cleaned
         WHERE label_values[a.label_no] = 1 AND label_values[b.label_no] = 1) AS both_rows
      FROM label_names a JOIN label_names b ON a.label <> b.label)
"""

LABEL_SET_COUNTS = f"""
WITH {CLEANED}
SELECT label_set, label_count, count(*) AS cleaned_rows, count(*) / (SELECT count(*) FROM cleaned) AS share
FROM (SELECT coalesce(string_agg(label, ';' ORDER BY label_no) FILTER (value = 1), '') AS label_set,
        CAST(sum(value) AS INT) AS label_count
      FROM cleaned_labels GROUP BY text_no)
GROUP BY label_set, label_count
"""

CLEANED_TABLE = f"""
WITH {CLEANED}
SELECT *, {_GENRE_FLAGS.format(table="cleaned")} AS genre_flags FROM cleaned
"""

ALL_MESSAGES_TABLE = f"""
WITH {LABELS},
joined AS (
    SELECT id, nullif(message, '') AS message, nullif(original, '') AS original, nullif(genre, '') AS genre,
        list_transform(
            (SELECT list(label ORDER BY label_no) FROM label_names),
            lambda label: list_filter(
                string_split(categories, ';'), lambda item: split_part(item, '-', 1) = label)) AS items
    FROM messages LEFT JOIN categories USING (id))
SELECT id, message, original, genre,
    list_transform(
        list_transform(items, lambda own: CASE WHEN len(own) = 1 THEN own[1] END),
        lambda item: {_ITEM_VALUE}) AS label_values,
    {_GENRE_FLAGS.format(table="messages")} AS genre_flags
FROM joined
"""
