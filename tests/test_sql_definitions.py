"""Tests that every job expressible in SQL matches its reference query."""

import pytest

from tests.support import assert_same_rows, query, selected_jobs, submit_jobs
from titlemill.jobs import JOBS


@pytest.fixture(scope="module")
def results(request, spark, source):
    return submit_jobs(spark, source, selected_jobs(request))


def test_sample_export_features_match_sql_without_broadcasts(cluster_like, sample_data):
    exports_dir = str(sample_data / "sf0.001")
    assert_same_rows(
        JOBS["export_features"](cluster_like, exports_dir),
        query(exports_dir, "export_features"),
    )
