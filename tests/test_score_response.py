"""Tests for mean predictions by score, using synthetic titles."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from titlemill.models.forest import RandomForest, ForestSettings
from titlemill.plans import prediction
from titlemill.plans.dataset import Dataset


def test_titles_differing_only_in_score_are_predicted_once_and_weighted_by_count(
    spark, monkeypatch
):
    features = spark.range(500).selectExpr(
        "id AS anime_id",
        "5 + id / 125 AS score",
        "id * (1 + id % 7) AS members",
        "'TV' AS type",
        "DATE '2020-01-01' AS start_date",
        "least(id % 7, 2) AS genre_count",
        "1 AS producer_count",
        "1 AS studio_count",
        "0 AS voice_actor_count",
    )
    dataset = Dataset.of(features)
    settings = ForestSettings(trees=3)
    monkeypatch.setattr(prediction, "open_dataset", lambda *_: dataset)
    with mock.patch.object(
        RandomForest, "predict", autospec=True, side_effect=RandomForest.predict
    ) as predict_spy:
        actual = collect_rows(prediction.forest_score_response(spark, "", settings))
    forest, input_df = predict_spy.call_args.args
    assert input_df.count() == 3 * len(prediction.RESPONSE_SCORES)

    predictions_df = forest.predict(
        dataset.test.withColumn(
            "score", F.explode(F.lit(list(prediction.RESPONSE_SCORES)))
        )
    )
    aggregates = (
        F.count("*"),
        F.avg(dataset.least_squares.model.prediction()),
        F.avg("prediction"),
    )
    expected = sorted(collect_rows(predictions_df.groupBy("score").agg(*aggregates)))
    assert [tuple(map(float, row)) for row in actual] == [
        pytest.approx(row, rel=1e-12) for row in expected
    ]
