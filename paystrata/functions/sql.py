"""Helpers for building Spark SQL expression strings.

A SQL string reaches the JVM in one call, whereas the same expression built from ``Column``
operators needs several calls per operator. The user table is built from a few hundred expressions,
so this saves seconds of start-up time in every job.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escape dollar signs because Spark applies ${...} variable substitution to SQL strings.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: Any) -> str:
    """Render a Python value as a SQL literal. Lists and tuples become arrays, and mappings become maps."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, (bytes, bytearray)):
        return f"X'{value.hex()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(f'{literal(key)}, {literal(item)}' for key, item in value.items())})"
    return f"array({', '.join(map(literal, value))})"


def is_in(expr: str, values: Iterable[Any]) -> str:
    """Build a null-safe ``IN`` predicate. The result is never null, and a null matches ``None`` in ``values``."""
    values = list(values)
    in_list = ", ".join(literal(value) for value in values if value is not None)
    if not in_list:
        return f"isnull({expr})" if values else "false"
    return f"coalesce({expr} IN ({in_list}), {None in values})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division that returns 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def finite_or_null(expr: str) -> str:
    """Cast ``expr`` to double, replacing infinity and NaN with null.

    Modulo infinity preserves finite values and turns the rest into NaN, so ``expr`` only has to appear once.
    """
    return f"nanvl(double({expr}) % double('inf'), NULL)"


def aliased_exprs(**exprs: str) -> list[Column]:
    """Return one aliased column per SQL expression, for use in ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def with_exprs(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    projections = {name: f"{expr} AS `{name}`" for name, expr in exprs.items()}
    if projections.keys().isdisjoint(rows.columns):
        return rows.selectExpr("*", *projections.values())
    return rows.selectExpr(
        *({name: f"`{name}`" for name in rows.columns} | projections).values()
    )


def stack_rows(columns: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    """Build a SQL generator that explodes each input row into ``rows`` of expressions, named by ``columns``."""
    columns = list(columns)
    structs = (
        ", ".join(f"'{name}', {expr}" for name, expr in zip(columns, row, strict=True))
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({struct})' for struct in structs)}))"
    )


def search_sorted_right(value: str, sorted_array: str, size: int) -> str:
    """Count the elements <= ``value`` in a sorted array of length ``size`` by binary search. Never returns null."""
    steps = [2**power for power in reversed(range(max(size, 1).bit_length()))]
    step_expr = f"if(get({sorted_array}, _found + _step - 1) <= {value}, _found + _step, _found)"
    return (
        f"coalesce(aggregate({literal(steps)}, 0, (_found, _step) -> {step_expr}), 0)"
    )
