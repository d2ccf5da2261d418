"""Reference SQL (DuckDB dialect) shared by the reports' own SQL statements.

The statements read the tables as views named after them (``landed_orders``,
``order_messages``, ``product_catalog``).  They state what a query returns in
plain SQL and are used by the tests to check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Typed Bronze records: object_key, landed_at, body, element and the six Silver columns.
SILVER_RECORDS_SQL = (_HERE / "silver_records.sql").read_text()


def with_silver(select: str) -> str:
    """``select`` run over a ``silver`` relation of typed records (``select`` may start with WITH)."""
    body = select.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH silver AS (\n{SILVER_RECORDS_SQL}\n),\n{body[5:]}"
    return f"WITH silver AS (\n{SILVER_RECORDS_SQL}\n)\n{body}"


# Parsed messages of topic orders: partition, offset, log_time, value, reason and the five payload fields.
MESSAGE_ROWS_SQL = (_HERE / "message_rows.sql").read_text()


def with_messages(select: str) -> str:
    """``select`` run over a ``messages`` relation of parsed order messages (may start with WITH)."""
    body = select.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH messages AS (\n{MESSAGE_ROWS_SQL}\n),\n{body[5:]}"
    return f"WITH messages AS (\n{MESSAGE_ROWS_SQL}\n)\n{body}"


# Counted price rounded to cents, half away from zero on the shortest decimal form.
CENTS = (
    "CASE WHEN price IS NOT NULL AND NOT isnan(price) AND abs(price) < 1e16 "
    "THEN round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)), 2) END"
)
REVENUE = f"CAST(sum({CENTS}) AS DOUBLE)"
ORDERS = "count(order_uuid)"


def timestamp_sql(col: str) -> str:
    """DuckDB form of ``cast_timestamp``: ISO text to a UTC instant, other text NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
        f"(\\.[0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?') THEN TRY_CAST(CASE WHEN regexp_matches({col}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') "
        f"THEN {col} WHEN length({col}) = 10 THEN {col} || ' 00:00:00Z' ELSE {col} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


# Product key: NFC, lower case, white space runs collapsed to one space, trimmed.
PRODUCT_KEY = "trim(regexp_replace(lower(nfc_normalize(product_name)), '\\s+', ' ', 'g'))"
# Status trimmed of white space and upper-cased.
NORM_STATUS = "upper(trim(status, ' \t\n\r' || chr(11) || chr(12)))"
