"""DuckDB statements stating what the load checks return."""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"

QUARANTINE_TEXT_LINES = rf"""
WITH per_line AS (
  SELECT line_id, any_value(book_id) AS book_id, any_value(text) AS text, count(*)::BIGINT AS copies
  FROM text_lines GROUP BY line_id
)
SELECT line_id, book_id,
       CASE WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'unknown_book'
            WHEN text IS NULL THEN 'null_text'
            WHEN regexp_full_match(text, '{WS}*') THEN 'blank_text'
            ELSE 'ok' END AS status,
       copies
FROM per_line"""

LATE_LINES = """
WITH lines AS (SELECT DISTINCT line_id, book_id, loaded_at FROM text_lines),
running AS (
  SELECT *, max(loaded_at) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM lines
)
SELECT line_id, book_id, loaded_at,
       CAST(floor((epoch_us(latest) - epoch_us(loaded_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM running WHERE loaded_at < latest"""

STATEMENTS = {
    "quarantine_text_lines": QUARANTINE_TEXT_LINES,
    "late_lines": LATE_LINES,
}
