"""Keyed "latest version wins" selection, the core of every upsert.

The winner of each key is found with ``max(struct(order..., row))`` in a
grouped aggregate.  Unlike ``row_number()`` over a window, the aggregate is
combined map-side, so a key with a huge number of copies (exact repeats,
re-fetches) is reduced inside every input task before the shuffle and never
lands in one task whole.  Struct comparison puts nulls first, so a null in an
ordering field is the smallest value; the full row is the last tie-breaker,
which makes the result independent of input order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (nulls smallest).

    ``payload`` names the columns kept besides the keys (default: all others).
    """
    keys = list(keys)
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    best = F.max(F.struct(order_struct.alias("o"), F.struct(*payload).alias("row")))
    return (df.groupBy(*keys)
              .agg(best.alias("best"))
              .select(*keys, *[F.col(f"best.row.{c}").alias(c) for c in payload]))
