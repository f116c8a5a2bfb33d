"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching (condition, value) pair."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR, pairwise to keep the expression tree shallow. Return false if there are none."""
    terms = list(conditions) or [F.lit(False)]
    while len(terms) > 1:
        terms = [
            reduce(operator.or_, terms[i : i + 2]) for i in range(0, len(terms), 2)
        ]
    return terms[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def let(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once, which Spark does not guarantee in conditional expressions."""
    return F.transform(F.array(value), fn)[0]


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive `columns` so that each is computed once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference,
    which would parse a document once per field. It does not push filters into a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
