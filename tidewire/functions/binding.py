"""Helpers that avoid re-evaluating expensive subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline_outer, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per conditional branch."""
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into one column per field. A null struct yields all nulls.

    Unlike a projection, a generator is not inlined into downstream filters, so the struct is evaluated once
    per row regardless of how its fields are used.
    """
    return inline_outer(array(struct_col))
