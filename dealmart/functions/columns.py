"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Return a ``Column`` given either a column or its name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: ColumnOrName) -> Column:
    """Block predicate pushdown into an expression without changing its value. Limited to one per projection.

    Spark pushes a filter below the projection that parses a column, which parses it twice. Exploding
    a single-element array prevents this, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))


def without_codegen(value: ColumnOrName) -> Column:
    """Exclude a large, rarely evaluated expression from whole-stage codegen without changing its value.

    The JVM does not JIT-compile methods over 8,000 bytes, so an oversized generated method slows down every row.
    Spark skips codegen for expressions that contain a lambda.
    """
    return F.transform(F.array(value), lambda x: x)[0]


def flag(condition: Column) -> Column:
    """Return a summable indicator: 1 if the condition is true, 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality: two nulls are equal, and null differs from any non-null value."""
    return ~column(left).eqNullSafe(column(right))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, column(value))))
