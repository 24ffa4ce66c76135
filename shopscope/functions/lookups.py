"""Exact-match dictionary lookups as native map expressions."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(col: Column | str, mapping: Mapping[str, object], value_type: str) -> Column:
    """Map ``col`` through ``mapping`` by exact match; anything else gives null.

    The mapping becomes a literal ``MAP`` folded into the projection, so the
    lookup is a hash probe inside generated code, with no join and no UDF.
    """
    c = F.col(col) if isinstance(col, str) else col
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.try_element_at(m, c)).cast(value_type)
