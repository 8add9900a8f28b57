"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import pytest

from crashlens import queries
from crashlens.plans.sql import reference_sql, reference_sql_names

from compare import assert_same_rows, duckdb_rows

NAMES = reference_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    df = getattr(queries, name)(spark, base)
    cols, expected = duckdb_rows(base, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)
