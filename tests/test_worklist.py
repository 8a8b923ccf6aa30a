"""The refresh worklist at past times."""

import pytest
from helpers import assert_same_rows, data_dir, duckdb_rows
from surveyforge.queries import reviews as q


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_reference_sql(spark, folder):
    cols, rows = duckdb_rows(data_dir(folder), q.WORKLIST_REPLAY_SQL)
    assert rows
    assert_same_rows(q.worklist_replay(spark, data_dir(folder)), cols, rows)
