"""Stable hashed keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def surrogate_key(*columns: str | Column) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '|'.

    A null field becomes '' but keeps its separator, so (a, null, b) and
    (a, b) hash differently; ``concat_ws`` alone would skip the null.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in columns]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
