"""Helpers for comparing Spark results with the reference SQL or with each other."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from factorloom.definitions import resolve_dependencies, read_definition
from factorloom.sources.schemas import DOWNLOADS, PANEL_INPUTS


class SqlReference:
    """Runs SQL definitions in DuckDB against a directory of tables and caches the results."""

    def __init__(self, folder: str) -> None:
        self._db = duckdb.connect()
        self._built: set[str] = set()
        for table in (*PANEL_INPUTS, DOWNLOADS):
            path = Path(folder) / f"{table.name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                self._db.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
                )

    def __getitem__(self, name: str) -> pa.Table:
        return self.run(f"-- uses: {name}\nSELECT * FROM {name}")

    def run(self, sql: str) -> pa.Table:
        for name in resolve_dependencies(sql):
            if name not in self._built:
                self._db.execute(f"CREATE TABLE {name} AS\n{read_definition(name)}")
                self._built.add(name)
        return pa.table(self._db.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, rtol: float = 1e-9, atol: float = 2e-12
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    assert dict(zip(actual.schema.names, actual.schema.types)) == dict(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.schema.names == expected.schema.names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        is_equal = pc.equal(left.is_null(), right.is_null()).to_numpy()
        if name in float_cols:
            is_equal &= np.isclose(
                left.fill_null(0), right.fill_null(0), rtol=rtol, atol=atol
            )
        else:
            is_equal &= pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(~is_equal)
        display_cols = list(dict.fromkeys([*exact_cols[:4], name]))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} of {len(is_equal)} rows\n"
            f"actual:   {actual.select(display_cols).take(mismatches[:3]).to_pylist()}\n"
            f"expected: {expected.select(display_cols).take(mismatches[:3]).to_pylist()}"
        )


def assert_same_records(
    actual: pa.Table, records: list[tuple], rtol: float = 1e-7
) -> None:
    """Assert that ``actual`` matches a non-empty list of records computed in Python."""
    assert records
    rows = [dict(zip(actual.schema.names, record, strict=True)) for record in records]
    assert_same_rows(
        actual, pa.Table.from_pylist(rows, actual.schema), rtol, atol=1e-10
    )


def extract_years(dates: pd.Series) -> pd.Series:
    return pd.to_datetime(dates).dt.year


@contextmanager
def newly_written(folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the rows of all Parquet files the block added."""
    existing_files = set(folder.rglob("*.parquet"))
    rows = []
    yield rows
    for file in set(folder.rglob("*.parquet")) - existing_files:
        rows += pq.ParquetFile(file).read().to_pylist()
