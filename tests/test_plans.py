"""Tests for the physical plan properties that determine whether a job scales."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import final_plan
from titlemill.plans.features import title_features


@pytest.fixture(scope="module")
def feature_plans(cluster_like, awkward) -> str:
    """Return the physical plans of the feature table and all its intermediate scratch tables."""
    cluster_like.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        features = title_features(cluster_like, awkward)
    return "\n".join(
        map(
            final_plan,
            [features, *(call.args[0]._df for call in write_spy.call_args_list)],
        )
    )


def test_features_avoid_python_udfs_expensive_operators_and_free_text(feature_plans):
    assert not re.search(
        "Python|Arrow|Expand|Cartesian|NestedLoop|Window|SinglePartition|synopsis",
        feature_plans,
    )


def test_features_do_not_force_broadcast(feature_plans):
    assert "Broadcast" not in feature_plans


@pytest.mark.parametrize(
    "feed",
    ["anime_genres", "anime_companies", "anime_characters", "anime_voice_actors"],
)
def test_features_scan_each_link_feed_once(feature_plans, feed):
    assert feature_plans.count(f"/{feed}.parquet") == 1
