"""JSON parsing that takes a text only when it holds exactly one standard JSON value.

``from_json`` alone stops reading after the first value, so text behind it goes
unnoticed, and by default it takes single quotes, ``NaN`` and quoted ``"NaN"``
numbers. Here the text is parsed as the first of two array elements; only when
the second one is the end mark put behind the text was all of it one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STANDARD = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The record separator, a control character that order data has no use for.
_END_TEXT = '"\\u001e"'

# From the end of the last match: anything but numbers, strings whole, then one number.
_NEXT_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def _end_mark(kind: T.DataType) -> str:
    if isinstance(kind, T.ArrayType):
        return f"[{_end_mark(kind.elementType)}]"
    if isinstance(kind, T.StructType):
        return f'{{"{kind.fields[0].name}":{_END_TEXT}}}'
    return _END_TEXT


def parse_whole(text: Column, kind: T.DataType) -> Column:
    """The one JSON value in ``text`` as ``kind``, else NULL.

    ``kind`` is text, a struct whose first field is text, or an array of either.
    A field of the wrong JSON type is NULL while the others survive. The parse
    is named once, so it runs once per row.
    """
    end = _end_mark(kind)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{end}]")), T.ArrayType(kind), _STANDARD)
    mark = F.from_json(F.lit(end), kind, _STANDARD) if isinstance(kind, (T.StructType, T.ArrayType)) else F.lit("\x1e")
    whole = F.filter(F.array(parsed), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == mark))
    return F.get(F.transform(whole, lambda p: F.get(p, F.lit(0))), F.lit(0))


def quote_numbers(text: Column) -> Column:
    """JSON text with every number put in quotes, so that parsing keeps its written form."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
