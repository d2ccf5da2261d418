"""Product-name keys: spelling variants of one name map to one key.

The key is the name in Unicode NFC, lower-cased, with runs of white space
collapsed to one space and trimmed.  Spark has no Unicode normalisation
function, so the key is a vectorised pandas UDF, and callers apply it to
distinct names (a few hundred), never to every order row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def product_key_of(name: str | None) -> str | None:
    """The key of one product name (NULL stays NULL)."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


@F.pandas_udf(T.StringType())
def _product_key(names: pd.Series) -> pd.Series:
    return names.map(product_key_of, na_action="ignore")


def product_key(name: Column | str) -> Column:
    """Column expression of the product key."""
    return _product_key(F.col(name) if isinstance(name, str) else name)
