"""Wire formats shared by the order producers and the message ingest."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MESSAGE_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_timestamp(ts: Column | str) -> Column:
    """An instant as UTC wall time ``yyyy-MM-dd HH:mm:ss``, fractions truncated.

    Counted from the epoch as a time without zone, so the session zone and its
    clock changes play no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=F.unix_seconds(_col(ts)))).cast("string")


def round_price(price: Column | str) -> Column:
    """Round to cents, ties to even, on the shortest decimal form (2.675 -> 2.68, 2.665 -> 2.66)."""
    return F.bround(_col(price), 2)


def decode_value(value: Column | str) -> Column:
    """Message bytes decoded as UTF-8 text; NULL stays NULL."""
    return _col(value).cast("string")


def encode_json(*fields: str) -> Column:
    """A JSON object of the non-NULL fields under their names (NULL fields omitted)."""
    names = list(fields) or MESSAGE_COLUMNS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "true"})
