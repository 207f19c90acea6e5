"""Helpers for expressions over arrays and sparse vectors."""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    from_json,
    lit,
    transform,
    unwrap_udt,
)


def constant_array(values: Sequence | np.ndarray, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    elements = values.tolist() if isinstance(values, np.ndarray) else list(values)
    return from_json(lit(json.dumps(elements)), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark does not eliminate common subexpressions inside lambdas or pushed-down filters, so an
    expensive expression would otherwise be recomputed for each reference.
    """
    return transform(array(value), lambda x: body(x))[0]


def first_position(values: Column, value: Column) -> Column:
    """Return the zero-based index of the first element equal to ``value``, or -1 if absent."""
    return (array_position(values, value) - 1).cast("int")


def sum_of(values: Column, func: Callable[[Column], Column]) -> Column:
    """Return the sum of ``func(x)`` over an array's elements, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def sparse_indices(vector_col: str) -> Column:
    """Return the active indices of a sparse ML vector in ascending order."""
    return unwrap_udt(col(vector_col))["indices"]


def sparse_values(vector_col: str) -> Column:
    """Return the values of a sparse ML vector, aligned with :func:`sparse_indices`."""
    return unwrap_udt(col(vector_col))["values"]
