"""Every query with an independent SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import careflow
from careflow.plans import queries
from tests.conftest import assert_same_rows, duck

SQL_FILES = sorted(Path(careflow.__file__).parent.glob("*/sql/*.sql"))

# SQL named after a whole job is compared with the job's main table.
PURE_QUERY = {
    "cascade_report": queries.cascade_table,
    "legacy_report": queries.legacy_table,
    "provider_review_export": queries.provider_review_list,
    "cascade_counts": queries.cascade_in_one_row,
}


def query_for(name: str):
    return PURE_QUERY.get(name) or getattr(queries, name)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_independent_sql(spark, folder, sql_file, request):
    path = request.getfixturevalue(folder)
    df = query_for(sql_file.stem)(spark, path)
    assert_same_rows(df, duck(path), sql_file.read_text())
