"""Evaluate an expression once per row and reuse it, like a local variable."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v = value`` computed once per row.

    Catalyst copies a projected expression into every filter pushed below it,
    and filters do not share repeated subexpressions; binding an expensive
    value (lower-casing a payload, parsing a document) through a one-element
    array and a lambda keeps it to a single evaluation wherever the
    expression ends up.
    """
    return F.transform(F.array(value), body)[0]
