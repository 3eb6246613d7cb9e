"""Lookup joins against small dimension tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this size are broadcast to every task; larger ones fall back to
# a shuffle join (adaptive execution may still re-plan it).
BROADCAST_MAX_BYTES = 128 << 20


def lookup_join(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting it when its size is bounded.

    Catalogs, rate calendars and other dimensions do not grow with the fact
    data; broadcasting them keeps skewed keys (one product on 8% of lines) from
    piling into one shuffle partition.  The bytes of its rows as text are summed
    first, so a lookup that has grown past the bound is joined the ordinary way.
    """
    size = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return df.join(F.broadcast(lookup) if size <= max_bytes else lookup, on, how)
