"""Tests that training jobs neither cache wide rows on executors nor materialize unused features."""

import pytest

from gustline.operators.batches import PACKED
from gustline.queries import models, streams
from gustline.sources import scratch

TRAINING_JOBS = [
    streams.stream_score_uploads,
    streams.stream_test_uploads,
    models.learning_curve,
    models.backtest_model,
    models.tune_and_train_model,
]


@pytest.mark.parametrize("job", TRAINING_JOBS)
def test_packed_features_are_never_cached(spark, odd_folder, monkeypatch, job):
    dataframe_class = type(spark.range(0))
    original_persist = dataframe_class.persist

    def check_and_persist(df, *args):
        assert PACKED not in df.columns
        return original_persist(df, *args)

    monkeypatch.setattr(dataframe_class, "persist", check_and_persist)
    assert job(spark, odd_folder).count() > 0


def test_upload_backtest_materializes_features_only_for_training_rows(
    spark, odd_folder, monkeypatch
):
    original_load = scratch.load
    usable_and_packed_flags = set()

    def load_and_record_flags(*args):
        df = original_load(*args)
        if PACKED in df.columns:
            usable_and_packed_flags.update(
                df.select("_usable", df[PACKED].isNotNull()).distinct().collect()
            )
        return df

    monkeypatch.setattr(scratch, "load", load_and_record_flags)
    assert streams.stream_test_uploads(spark, odd_folder).count() > 0
    assert usable_and_packed_flags == {(True, True), (False, False)}
