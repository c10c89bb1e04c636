"""Tests that training does not cache a table that is already persisted."""

import pytest

from gustline.queries import models


@pytest.fixture
def no_second_copy(monkeypatch):
    monkeypatch.setattr(
        "gustline.models.training_set.cached",
        lambda df: pytest.fail("the rows are cached again"),
    )


def test_raw_to_predictions_reuses_stored_train_table(
    spark, odd_folder, no_second_copy
):
    assert models.raw_to_predictions(spark, odd_folder).filter("scored").count() > 0


def test_predict_power_reuses_cached_features(spark, odd_folder, no_second_copy):
    assert models.predict_power(spark, odd_folder).filter("scored").count() > 0
