"""Each query with a reference SQL statement equals DuckDB's answer over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from daymark.plans import jobs
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duckdb_rows

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_statement(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duckdb_rows(root, (SQL_DIR / f"{name}.sql").read_text())
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)
