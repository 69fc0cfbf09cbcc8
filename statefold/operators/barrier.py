"""Evaluate an expensive expression once per row.

The optimizer inlines a projected expression into every later reference, and pushes
filters below projections by substituting the expression text. For a JSON parse that
means parsing the same message once per reference. Producing the value with a
generator (``inline`` of a one-element array) makes it an operator output, which is
neither inlined nor crossed by pushed-down filters, while staying in the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the given columns, each computed exactly once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
