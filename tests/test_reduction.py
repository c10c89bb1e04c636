"""Tests for deduplicating forecast revisions and reducing forecasts to one per hour."""

from datetime import datetime

import pytest

from gustline.errors import ConfigurationError
from gustline.functions.times import Period
from gustline.operators.forecasts import (
    get_latest_forecasts,
    parse_valid_forecast_lines,
)
from gustline.operators.reduction import (
    ReductionSettings,
    pick_random,
    reduce_forecasts,
)
from gustline.queries import inputs, reduction
from gustline.sources import schemas
from gustline.sources.readers import DataFolder
from tests.brute_force import FARM_HOUR, in_order
from tests.support import assert_same_rows

NOON = datetime(2011, 5, 1, 12)


@pytest.fixture
def merged(spark):
    """Return one hour for three farms: metered with five valid forecasts, unmetered with two, and metered with one."""
    speeds = {
        ("wp1", 0.5): {1: 1.0, 7: 2.0, 13: None, 19: 4.0, 25: 5.0, 37: 6.0},
        ("wp2", None): {1: None, 13: 8.0, 25: 9.0},
        ("wp3", 0.1): {1: 3.0},
    }
    rows = [
        (1, farm, NOON, lead, None, None, speed, 90.0, power)
        for (farm, power), speed_by_lead in speeds.items()
        for lead, speed in speed_by_lead.items()
    ]
    return spark.createDataFrame(rows, schemas.MERGED)


def test_deduplication_keeps_entire_latest_row_by_arrival_time_then_line_id(spark):
    early = datetime(2011, 5, 1, 1)
    late = datetime(2011, 5, 1, 2)
    lines = [
        (9, 1.0, 1.0, early),
        (2, 2.0, 2.0, late),
        (3, None, 3.0, late),
        (3, None, 3.0, late),
    ]
    rows = [
        (line_id, 1, "wp1", 2011050100, 12, u, None, ws, None, arrived_at)
        for line_id, u, ws, arrived_at in lines
    ]
    actual = get_latest_forecasts(spark.createDataFrame(rows, schemas.FORECAST_LINES))
    assert actual.select("valid_at", "u", "ws").collect() == [(NOON, None, 3.0)]


@pytest.mark.parametrize(
    "last", [datetime(2010, 12, 20, 13), datetime(2010, 12, 25, 11, 59)]
)
def test_period_filter_returns_exactly_the_hours_in_range(spark, odd_folder, last):
    lines = DataFolder(spark, odd_folder).forecast_lines()
    period = Period(datetime(2010, 12, 20, 12, 30), last)
    assert_same_rows(
        parse_valid_forecast_lines(lines, period),
        parse_valid_forecast_lines(lines).filter(period.contains()),
    )


@pytest.mark.parametrize(
    ("settings", "speeds"),
    [
        (ReductionSettings(), {"wp1": 2.0, "wp2": 8.0}),
        (ReductionSettings(order=0), {"wp1": 6.0, "wp2": 8.0, "wp3": 3.0}),
        (ReductionSettings(all_hours=("fresh",)), {"wp1": 1.0, "wp2": 8.0, "wp3": 3.0}),
        (ReductionSettings(known="average"), {"wp1": 3.6, "wp2": 8.0, "wp3": 3.0}),
        (
            ReductionSettings(all_hours=("average",), statistic="median"),
            {"wp1": 4.0, "wp2": 8.5, "wp3": 3.0},
        ),
    ],
)
def test_reduction_strategies(merged, settings, speeds):
    assert sorted(
        reduce_forecasts(merged, settings).select("windfarm", "ws").collect()
    ) == sorted(speeds.items())


@pytest.mark.parametrize(
    "settings",
    [
        {"known": "newest"},
        {"all_hours": ("fresh", "order")},
        {"statistic": "mode"},
        {"order": -1},
        {"scope": "site", "known": "average"},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ConfigurationError):
        ReductionSettings(**settings)


def test_random_forecast_is_sampled_uniformly(spark, odd_folder):
    candidates = in_order(inputs.forecasts(spark, odd_folder)).dropna(subset="ws")
    leads_by_hour = candidates.groupby(FARM_HOUR).hors
    candidates = candidates.assign(
        place=leads_by_hour.rank(), n_candidates=leads_by_hour.transform("size")
    )
    sampled = in_order(reduction.random_forecast(spark, odd_folder)).merge(candidates)
    assert (
        len(sampled) == len(sampled.drop_duplicates(FARM_HOUR)) == leads_by_hour.ngroups
    )
    frequencies = sampled[sampled.n_candidates == 4].place.value_counts(normalize=True)
    assert len(frequencies) == 4 and frequencies.between(0.2, 0.3).all()


def test_sampling_depends_on_seed_but_not_partitioning(spark, odd_folder):
    forecasts = inputs.forecasts(spark, odd_folder)
    sampled = pick_random(forecasts, ReductionSettings())
    assert_same_rows(
        sampled, pick_random(forecasts.repartition(5), ReductionSettings())
    )
    assert not sampled.exceptAll(
        pick_random(forecasts, ReductionSettings(seed=1))
    ).isEmpty()
