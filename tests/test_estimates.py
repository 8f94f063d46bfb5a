"""Tests that approximate results stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import Study
from tests.support import query
from titlemill.plans import estimates, explore
from titlemill.sources.exports import APPEARANCE_FEED, CASTING_FEED, CREDIT_FEED


def test_audience_percentiles_are_observed_values_within_rank_error(spark, source):
    titles = query(source, "load_titles").filter("type IS NOT NULL AND members >= 0")
    members_by_type = dict(
        titles.aggregate("type, list(members ORDER BY members)").fetchall()
    )
    quantiles = estimates.approx_audience_quantiles(spark, source).collect()
    assert sorted(row[:2] for row in quantiles) == [
        (title_type, pct)
        for title_type in sorted(members_by_type)
        for pct in estimates.AUDIENCE_PERCENTILES
    ]
    for title_type, pct, n, members in quantiles:
        min_rank = bisect_left(members_by_type[title_type], members) + 1
        max_rank = bisect_right(members_by_type[title_type], members)
        assert n == len(members_by_type[title_type]) and min_rank <= max_rank
        assert min_rank - n / 1000 - 1 <= n * pct / 100 <= max_rank + n / 1000 + 1


def test_reports_all_hot_keys_and_excludes_infrequent_keys(spark, source):
    hot_keys = estimates.approx_hot_keys(spark, source).collect()
    for feed in (CREDIT_FEED, APPEARANCE_FEED, CASTING_FEED):
        for column in feed.id_columns:
            counts = Counter(
                value
                for (value,) in query(source, feed.name).project(column).fetchall()
                if value is not None
            )
            reported = {
                row.key_value: row for row in hot_keys if row[:2] == (feed.name, column)
            }
            assert {
                value
                for value, count in counts.items()
                if count >= counts.total() / 100
            } <= reported.keys()
            for value, row in reported.items():
                assert row.column_rows == counts.total() <= 200 * counts[value]
                assert row.approx_rows == pytest.approx(
                    counts[value], abs=counts.total() / 400
                )


def test_bootstrap_confidence_band_matches_robust_standard_errors(spark, sample_data):
    source = str(sample_data / "sf0.01")
    fit, grid, weights = Study(source).trend()
    std_error = np.sqrt(weights**2 @ fit.residuals**2)
    _, x, fitted, lower, upper = np.array(
        sorted(explore.bootstrap_trend_band(spark, source).collect())
    ).T
    assert (x, fitted) == (pytest.approx(grid), pytest.approx(weights @ fit.y))
    assert (fitted - lower) / std_error == pytest.approx(1.96, abs=0.5)
    assert (upper - fitted) / std_error == pytest.approx(1.96, abs=0.5)
