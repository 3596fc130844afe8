"""Compare results with the reference SQL, ignoring row order and allowing for floating-point error."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from paystrata import statements

# (rtol, atol) per column. Tiny p-values must match in significant digits; distances are differences of large numbers.
_TOLERANCES = {"p_value": (1e-8, 1e-300), "distance_m": (1e-9, 1e-6)}


class Expected:
    """Runs the reference SQL statements on the tables in the given folders and caches each result."""

    def __init__(self, *folders: str | Path):
        self.connection = duckdb.connect()
        self._done: set[str] = set()
        for table_path in (
            path for folder in folders for path in Path(folder).glob("*.parquet")
        ):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self.connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )

    def __setitem__(self, name: str, table: pa.Table) -> None:
        """Override a statement's result with ``table``."""
        self.connection.register(name, table)
        self._done.add(name)

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", uses=name)

    def query(self, sql: str, uses: str | None = None) -> pa.Table:
        for step, step_sql in (
            statements.resolve_statement_steps(uses).items() if uses else ()
        ):
            if step not in self._done:
                self.connection.execute(f"CREATE TABLE {step} AS {step_sql}")
                self._done.add(step)
        return self.connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    _assert_same_values(actual, expected)


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    if expected:
        _assert_same_values(
            pa.Table.from_pylist(actual), pa.Table.from_pylist(expected)
        )


def _assert_same_values(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.num_rows, actual.column_names) == (
        expected.num_rows,
        expected.column_names,
    )
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    for name, actual_col, expected_col in zip(
        expected.column_names, actual.columns, expected.columns
    ):
        if actual_col.equals(expected_col):
            continue
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"different nulls in {name}"
        if pa.types.is_floating(expected_col.type):
            rtol, atol = _TOLERANCES.get(name, (1e-9, 1e-9))
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                rtol,
                atol,
                False,
                name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), name
            )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors can only reorder otherwise equal rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
