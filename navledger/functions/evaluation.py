"""Helpers to avoid evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a predicate pushdown barrier, for use in ``withColumn``.

    Pushing down a filter on a derived column inlines the expression at every reference, which
    would parse a document several times. Filters on a generator's output cannot be pushed below
    it, and this generator yields exactly one row.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
