"""Tests for selecting the latest forecast without computing counts."""

from gustline.operators.reduction import ReductionSettings, freshest
from gustline.queries import inputs
from gustline.sources.scratch import materialize
from tests.support import assert_same_rows, get_shuffle_write_bytes


def test_older_forecasts_are_dropped_before_the_shuffle(spark, odd_folder):
    forecasts_df = materialize(inputs.forecasts(spark, odd_folder))
    settings = ReductionSettings()
    initial_bytes = get_shuffle_write_bytes(spark)
    expected = (
        freshest.with_counts(forecasts_df, settings)
        .select(*forecasts_df.columns)
        .toArrow()
    )
    bytes_after_baseline = get_shuffle_write_bytes(spark)
    assert_same_rows(freshest(forecasts_df, settings), expected, tolerance=0)
    assert get_shuffle_write_bytes(spark) - bytes_after_baseline < 0.5 * (
        bytes_after_baseline - initial_bytes
    )
