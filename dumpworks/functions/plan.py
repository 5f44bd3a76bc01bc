"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(expr: Column) -> Column:
    """``expr`` as a generator output (a one-element ``explode``).

    Filters on a projected column are pushed below the projection with the
    column's expression substituted into the condition. For an expensive
    expression such as an XML parse, referenced by many fields of a
    classification, that would evaluate it once per reference. A generator's
    output is an attribute the optimizer cannot inline, so the expression runs
    once per row. Use it as the single generator of a ``select``.
    """
    return F.explode(F.array(expr))
