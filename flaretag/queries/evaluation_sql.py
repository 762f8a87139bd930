"""DuckDB reference SQL for the queries in ``evaluation``."""

from flaretag.queries.inputs_sql import CLEANED

_LABEL_OUTCOMES = """
pairs AS MATERIALIZED (
    SELECT row_number() OVER () AS pair_no, *
    FROM (SELECT DISTINCT * FROM prediction_log WHERE flagged IS NOT NULL) JOIN {truth} USING (id)),
verdicts AS (
    SELECT *, label_values[label_no] = 1 AS actual, list_contains(flagged, label) AS predicted
    FROM (SELECT *, generate_subscripts(label_values, 1) AS label_no FROM pairs) JOIN label_names USING (label_no))"""

_SCORED = f"{CLEANED}, {_LABEL_OUTCOMES.format(truth='label_sets')}"

_F1 = """
SELECT {by}, label, count(*) FILTER (actual AND predicted) AS tp,
    count(*) FILTER (predicted AND NOT actual) AS fp, count(*) FILTER (actual AND NOT predicted) AS fn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM verdicts GROUP BY {by}, label"""

OVERVIEW_SERIES = """
SELECT 'genre' AS series, genre AS name, count(message) AS total FROM cleaned WHERE genre IS NOT NULL GROUP BY genre
UNION ALL
SELECT 'label', label, count(*) FILTER (value = 1) FROM label_names LEFT JOIN cleaned_labels USING (label)
GROUP BY label"""

F1_PER_LABEL = f"WITH {_SCORED} {_F1.format(by='model_name')}"

F1_BY_GENRE = f"""
WITH {CLEANED},
genre_sets AS (SELECT DISTINCT id, genre, label_values FROM cleaned WHERE genre IS NOT NULL),
{_LABEL_OUTCOMES.format(truth="genre_sets")} {_F1.format(by="model_name, genre")}
"""

SUBSET_ACCURACY = f"""
WITH {_SCORED}
SELECT *, row_number() OVER (ORDER BY accuracy DESC, model_name) = 1 AS best
FROM (SELECT model_name, count(*) AS pairs, count(*) FILTER (is_right) AS all_right,
        avg(CAST(is_right AS INT)) AS accuracy
      FROM (SELECT model_name, bool_and(actual = predicted) AS is_right FROM verdicts GROUP BY pair_no, model_name)
      GROUP BY model_name)
"""

MISCLASSIFIED_MESSAGES = f"""
WITH {_SCORED}
SELECT prediction_id, id, model_name,
    coalesce(list(label ORDER BY label_no) FILTER (actual AND NOT predicted), []) AS missed,
    coalesce(list(label ORDER BY label_no) FILTER (predicted AND NOT actual), []) AS spurious
FROM verdicts GROUP BY pair_no, prediction_id, id, model_name HAVING bool_or(actual <> predicted)
"""

LATEST_PREDICTIONS = """
SELECT id, model_name, prediction_id, scored_at, flagged FROM prediction_log
WHERE id IS NOT NULL AND flagged IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, model_name ORDER BY scored_at DESC, prediction_id DESC) = 1
"""

OVERVIEW_REPORT = f"""
WITH {_SCORED},
in_use AS (SELECT model_name FROM prediction_log ORDER BY scored_at DESC, prediction_id DESC LIMIT 1),
scores AS (FROM ({_F1.format(by="model_name")}) SEMI JOIN in_use USING (model_name))
SELECT series, name, CAST(total AS DOUBLE) AS value FROM ({OVERVIEW_SERIES})
UNION ALL SELECT 'f1', label, coalesce(f1, 0) FROM label_names LEFT JOIN scores USING (label)
"""

PREDICTIONS_WITH_MESSAGES = f"""
WITH {CLEANED}
SELECT prediction_id, id, model_name, flagged, message, original, genre, label_values
FROM (SELECT DISTINCT * FROM prediction_log) LEFT JOIN cleaned USING (id)
"""
