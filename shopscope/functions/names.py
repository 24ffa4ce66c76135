"""Column-name standardization.

A raw header such as ``" Purchase Amount (USD) "`` becomes
``purchase_amount_usd``: trim white space, lower-case ASCII letters, turn each
space into ``_``, delete ``(`` and ``)``, turn ``/`` into ``_``.  Repeated
underscores are kept, so ``"A / B"`` gives ``a___b``.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWER_TABLE = str.maketrans(_ASCII_UPPER, _ASCII_LOWER)


def standard_name(raw: str) -> str:
    """Standardize one column name (pure function, used on schemas)."""
    name = raw.strip().translate(_LOWER_TABLE)
    return name.replace(" ", "_").replace("(", "").replace(")", "").replace("/", "_")


def standard_name_expr(raw: Column) -> Column:
    """The same rule as :func:`standard_name`, as a Spark expression.

    Used where names arrive as data, such as header lines of landed CSV files.
    """
    trimmed = F.regexp_replace(raw, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    name = F.translate(trimmed, _ASCII_UPPER, _ASCII_LOWER)
    name = F.translate(name, "()", "")
    return F.translate(name, " /", "__")


class ColumnNameCollision(ValueError):
    """Two raw columns standardize to the same name."""


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`standard_name`; reject names that collide."""
    new = [standard_name(c) for c in df.columns]
    clashes = sorted(n for n, k in Counter(new).items() if k > 1)
    if clashes:
        raise ColumnNameCollision(f"columns collide after standardizing: {clashes}")
    return df.toDF(*new)
