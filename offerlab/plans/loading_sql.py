"""DuckDB reference SQL for the queries in ``loading``."""

from offerlab.plans.common_sql import (
    CATALOG_ROWS,
    COMPACT_ROWS,
    RATING_ROWS,
    TRANSACTION_COLUMNS,
    WIDE_ROWS,
    compact_feed_ctes,
    wide_feed_ctes,
)

_LINE_FEED = r"\n"
_RESTORE_COMMAS = ", ".join(
    f"replace({column}, chr(10), ',') AS {column}"
    for column in ("last_name", "first_initial", "memo", "vendor", "category")
)

INGEST_WIDE_TRANSACTIONS = f"WITH {WIDE_ROWS} SELECT * FROM wide_rows"

INGEST_COMPACT_TRANSACTIONS = f"WITH {COMPACT_ROWS} SELECT * FROM compact_rows"

LOAD_RATINGS_FILE = f"WITH {RATING_ROWS} SELECT * FROM rating_rows"

LOAD_CATEGORY_CATALOG = f"WITH {CATALOG_ROWS} SELECT * FROM catalog_rows"

QUARANTINE_BAD_LINES = f"""
WITH {WIDE_ROWS}, {COMPACT_ROWS}
SELECT feed, file_id, line_no, reason, raw_line
FROM (FROM wide_judged UNION ALL FROM compact_judged) WHERE reason IS NOT NULL
"""


def _repair_candidates_cte(
    feed: str, amount: int, txn_date: int, item: int, convert_layout_expr: str
) -> str:
    """Build the ``new_<feed>_lines`` CTE with one row per malformed line and repair. Field positions are 1-based."""

    def replace_in_fields(
        positions: str, pattern: str, replacement: str, fields_expr: str = "f"
    ) -> str:
        replace_expr = f"if(place IN ({positions}), regexp_replace(field, '{pattern}', '{replacement}'), field)"
        return f"array_to_string(list_transform({fields_expr}, lambda field, place: {replace_expr}), ',')"

    quoted_comma_pattern = ',"([^",]*),( [^",]*|[0-9]{3}[.][0-9]+)"(,|$)'
    unquoted_fields = rf"string_split(regexp_replace(raw_line, '{quoted_comma_pattern}', ',\1' || chr(10) || '\2\3'), ',')"
    return rf"""
new_{feed}_lines AS (
    SELECT file_id, line_no, unnest(range(6)) AS attempt,
           unnest(['semicolons', 'other_layout', 'quoted_comma', 'dollar_sign', 'iso_date', 'decimal_id']) AS repair,
           unnest([
               if(len(f) = 1, replace(raw_line, ';', ','), raw_line),
               {convert_layout_expr},
               {replace_in_fields(f"1, {amount}, {txn_date}, {item}", _LINE_FEED, "", unquoted_fields)},
               {replace_in_fields(amount, r"^ *(-?)[$]", r"\1")},
               {replace_in_fields(txn_date, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([T ]|$)", r"\2/\3/\1 ")},
               {replace_in_fields(f"1, {item}", r"^([0-9]{1,15})[.]0+$", r"\1")}
           ]) AS raw_line
    FROM (SELECT *, string_split(raw_line, ',') AS f FROM {feed}_judged WHERE reason IS NOT NULL)
)"""


_COMPACT_AS_WIDE = "if(len(f) = 9, array_to_string([f[1], '', '', ''] || f[2:7] || ['', f[9], f[8]], ','), raw_line)"
_WIDE_AS_COMPACT = "if(len(f) = 13, array_to_string([f[1]] || f[5:10] || [f[13], f[12]], ','), raw_line)"

REPAIR_QUARANTINED_LINES = f"""
WITH {WIDE_ROWS}, {_repair_candidates_cte("wide", 8, 10, 13, _COMPACT_AS_WIDE)}, {wide_feed_ctes("new_wide")},
{COMPACT_ROWS}, {_repair_candidates_cte("compact", 5, 7, 8, _WIDE_AS_COMPACT)}, {compact_feed_ctes("new_compact")}
SELECT replace(feed, 'new_', '') AS feed, file_id, line_no, repair, {TRANSACTION_COLUMNS}
FROM (SELECT * REPLACE ({_RESTORE_COMMAS}) FROM (FROM new_wide_judged UNION ALL FROM new_compact_judged))
WHERE reason IS NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY feed, file_id, line_no)
"""

LOAD_FILES_ALL_OR_NOTHING = f"""
WITH {WIDE_ROWS}
SELECT file_id, count(*) AS n_lines, count(reason) AS n_bad,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no,
       arg_min(raw_line, line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       n_bad = 0 AS accepted, if(n_bad = 0, n_lines, 0) AS n_loaded
FROM wide_judged GROUP BY file_id
"""

MERGE_CATALOG_EDITION = f"""
WITH {CATALOG_ROWS},
loaded AS (SELECT item_id, min(description) AS text FROM category_catalog GROUP BY item_id),
edition AS (
    SELECT item_id, description AS text FROM catalog_rows
    QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id)
)
SELECT item_id, if(edition.item_id IS NULL, loaded.text, edition.text) AS description,
       loaded.text AS old_description,
       CASE WHEN loaded.item_id IS NULL THEN 'inserted' WHEN edition.item_id IS NULL THEN 'kept'
            WHEN loaded.text IS NOT DISTINCT FROM edition.text THEN 'unchanged' ELSE 'updated' END AS action
FROM loaded FULL JOIN edition USING (item_id)
"""

CONSOLIDATE_TRANSACTION_HISTORY = f"""
WITH {WIDE_ROWS}, {COMPACT_ROWS},
history AS (
    SELECT 'history' AS feed, {TRANSACTION_COLUMNS} FROM card_transactions
    UNION ALL SELECT 'wide', {TRANSACTION_COLUMNS} FROM wide_rows
    UNION ALL SELECT 'compact', {TRANSACTION_COLUMNS} FROM compact_rows
)
SELECT coalesce(strftime(txn_date, '%Y-%m'), 'unknown') AS txn_month, feed, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS charged,
       coalesce(sum(-amount) FILTER (isfinite(amount) AND amount < 0), 0) AS refunded
FROM history GROUP BY txn_month, feed
"""
