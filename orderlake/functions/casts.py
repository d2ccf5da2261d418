"""Text-to-type casts for landed order fields.

Landed values arrive as text (quoted or not), so each cast first checks the text
against the exact grammar it accepts and only then uses Spark's ``try_cast``.
The checks keep Spark from accepting forms the order data must reject, such as
``1.5d`` for a double or ``2026-04`` for a timestamp, and make every cast
independent of the session's ANSI and time-zone settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Plain positional notation, without an exponent.
PLAIN_NUMBER = r"^([+-]?)([0-9]*)(\.[0-9]*)?$"
# ISO date, optionally with a time, a fraction of up to six digits and a zone.
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _json_space_trim(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\n\r\u000b\f"))


def cast_int(text: Column | str) -> Column:
    """Text to a 32-bit integer, truncating toward zero.

    NULL when the text is not a decimal number or the truncated value falls outside
    the 32-bit range, so an id is never invented by wrap-around.  Plain integer
    text takes the fast path (one ``try_cast``); only other text is checked
    against the number grammar and truncated exactly.
    """
    raw = _col(text)
    t = _json_space_trim(raw)
    is_number = t.rlike(DECIMAL_NUMBER)
    sign = F.regexp_extract(t, PLAIN_NUMBER, 1)
    whole = F.regexp_extract(t, PLAIN_NUMBER, 2)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    from_plain = F.concat(sign, whole).try_cast("int")
    # Exponent forms go through an exact decimal so truncation happens on the true value.
    from_exponent = t.try_cast("decimal(38,27)").try_cast("int")
    exact = F.when(~is_number, F.lit(None).cast("int")).when(t.contains("e") | t.contains("E"), from_exponent).otherwise(from_plain)
    return F.coalesce(raw.try_cast("int"), exact)


# A decimal number or a named special value, with surrounding white space.
DOUBLE_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?Infinity|NaN)\s*$"


def cast_double(text: Column | str) -> Column:
    """Text to the nearest double; NaN and Infinity by name; any other text gives NULL."""
    t = _col(text)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def cast_timestamp(text: Column | str) -> Column:
    """ISO date or date-time text to an instant.

    A zone-less wall time is read as UTC whatever the session zone, an explicit
    ``Z`` or ``+HH:mm`` offset is applied, and impossible dates or times give NULL.
    """
    t = _col(text)
    ok = t.rlike(ISO_TIMESTAMP)
    n = F.length(t)
    has_zone = (n > 19) & (t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-"))
    zoned = F.when(n == 10, F.concat(t, F.lit(" 00:00:00Z"))).when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(ok, zoned.try_cast("timestamp"))
