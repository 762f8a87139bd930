"""DuckDB SQL for the parts of the ``training`` results that do not depend on a model or random sampling."""

from flaretag.queries.inputs_sql import LABEL_SETS, LABELS

ORDERED_LABELS = (
    f"WITH {LABELS} SELECT label, label_no FROM label_names ORDER BY label_no"
)

ROWS_PER_MESSAGE_ID = (
    "SELECT id, count(*) AS message_rows FROM messages WHERE id IS NOT NULL GROUP BY id"
)

UNLABELLED_MESSAGES = f"WITH {LABEL_SETS} SELECT DISTINCT id, message FROM messages ANTI JOIN label_sets USING (id)"
