"""Every job that has reference SQL returns exactly the rows of that SQL.

Run over the small tables and over the odd ones (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, duck_rows, rows_of
from tagstream.operators.reference import reference_sql, reference_sql_names
from tagstream.plans import batch

# Jobs whose batch function carries a suffix because a streaming form exists too.
BATCH_NAMES = {
    "posts_to_serving_tables": "posts_to_serving_tables_batch",
}

NAMES = reference_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, tables_dir, odd_dir, name, which):
    folder = tables_dir if which == "small" else odd_dir
    job = getattr(batch, BATCH_NAMES.get(name, name))
    actual = rows_of(job(spark, folder))
    expected = duck_rows(duck(folder), reference_sql(name))
    assert_same_rows(actual, expected)
