"""Test queries on small synthetic datasets against hand-calculated results for edge cases."""

import math
from datetime import datetime, timedelta

import pytest

from gustline.functions.times import to_hour_code
from gustline.models.settings import STANDARD_INPUTS
from gustline.plans.checks import data_quality_report
from gustline.queries import (
    cleaning,
    deliveries,
    features,
    profiling,
    reduction,
    streams,
)
from gustline.sources.formats import create_single_partition_df
from gustline.sources.readers import INPUT_SCHEMAS
from tests import made_up

START = datetime(2010, 3, 1)
NAN = float("nan")


def at(hour):
    return START + timedelta(hours=hour)


def make_forecast_row(hour, lead, ws=5.0, **overrides):
    valid_at = at(hour) if isinstance(hour, int) else hour
    return {
        "issue_date": to_hour_code(valid_at - timedelta(hours=lead)),
        "hors": lead,
        "ws": ws,
        **overrides,
    }


def make_dated_row(hour, **cells):
    return {"valid_date": to_hour_code(at(hour)), "valid_at": at(hour), **cells}


def series(**columns):
    return [
        make_dated_row(hour, **dict(zip(columns, cells, strict=True)))
        for hour, cells in enumerate(zip(*columns.values(), strict=True))
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes input tables, runs a query and collects the selected columns as sorted tuples.

    Input rows default to farm wp1 at site 1 and get sequential IDs.
    """

    def run_query(query, columns, **tables):
        for name in INPUT_SCHEMAS:
            defaults = {"site_id": 1, "windfarm": "wp1", "received_at": START}
            indexed_rows = enumerate(tables.get(name, ()))
            made_up.deliver(
                tmp_path,
                name,
                [
                    defaults | dict(line_id=n, test_id=n, upload_id=n) | row
                    for n, row in indexed_rows
                ],
            )
        return [
            tuple(row)
            for row in query(spark, str(tmp_path))
            .select(*columns.split())
            .orderBy(*columns.split())
            .collect()
        ]

    return run_query


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def test_thinning_increases_min_lead_at_positions_48_60_and_72(run):
    # Hour 10 is missing, so each later hour's cycle position is one less than its hour offset.
    forecasts = [
        make_forecast_row(hour, lead)
        for hour in range(86)
        if hour != 10
        for lead in (12, 13, 24, 25, 36, 37)
    ]
    rows = run(
        reduction.thin_forecast_history,
        "valid_at cycle_position hors",
        wind_forecasts=forecasts,
    )
    position_and_min_lead = {
        hour: next(row[1:] for row in rows if row[0] == at(hour))
        for hour in (48, 49, 60, 61, 72, 73, 84, 85)
    }
    assert list(position_and_min_lead.values()) == [
        (47, 12),
        (48, 13),
        (59, 13),
        (60, 25),
        (71, 25),
        (72, 37),
        (83, 37),
        (0, 12),
    ]


def test_padding_starts_at_each_cutoff(run):
    hours = [
        datetime(2012, 6, day, hour)
        for day, hour in ((23, 12), (23, 13), (24, 1), (25, 0), (25, 1))
    ]
    forecasts = [make_forecast_row(hour, 1) for hour in hours]
    assert run(
        reduction.pad_forecast_tail, "pad valid_at hors ws", wind_forecasts=forecasts
    ) == [
        *((0, hour, 1, 5.0) for hour in hours[:4]),
        *((1, hours[1], 1, 0.0), (1, hours[2], 2, 0.0), (1, hours[3], 3, 0.0)),
        *((2, hours[2], 1, 0.0), (2, hours[3], 2, 0.0)),
        (3, hours[3], 1, 0.0),
    ]


def test_wide_forecasts_distinguish_missing_measure_from_missing_forecast(run):
    forecasts = [
        make_forecast_row(0, 1, NAN),
        make_forecast_row(0, 13, 9.0),
        make_forecast_row(0, 13, 2.0),
        *(make_forecast_row(1, lead, float(lead)) for lead in range(1, 6)),
    ]
    rows = run(
        reduction.wide_forecasts,
        "n_forecasts ws_0 ws_1 ws_2 ws_3",
        wind_forecasts=forecasts,
    )
    assert rows == [(2, 2.0, 0.0, None, None), (5, 5.0, 4.0, 3.0, 2.0)]


def test_site_hour_can_be_both_known_and_missing(run):
    forecasts = [
        make_forecast_row(hour, lead) for hour in (0, 1) for lead in (2, 7, 13, 25, 37)
    ]
    forecasts += [
        make_forecast_row(0, 1, None, windfarm="wp2"),
        make_forecast_row(0, 13, windfarm="wp2"),
    ]
    readings = [make_dated_row(0, wp1=0.5), make_dated_row(1, wp1=0.6)]
    columns = "valid_at windfarm pick hors wp"
    assert run(
        reduction.aggregate_weather_site_dates,
        columns,
        wind_forecasts=forecasts,
        power_wide=readings,
    ) == [
        (at(0), "wp1", "known", 7, 0.5),
        (at(0), "wp1", "missing", 2, 0.5),
        (at(0), "wp2", "missing", 13, None),
        (at(1), "wp1", "known", 7, 0.6),
    ]


def test_clips_values_to_iqr_bounds(run):
    # The quartiles of ws are 2 and 4, so its bounds are -1 and 7. Both bounds of u are 1.
    farm_hours = series(
        ws=[-9.0, 2.0, 3.0, 4.0, 7.5, None], u=[1.0, 1.0, 1.0, 1.0, 8.0, NAN]
    )
    rows = run(
        cleaning.clip_iqr, "valid_at ws u", farm_hours=farm_hours + farm_hours[:1] * 5
    )
    assert [row[1:] for row in rows] == [
        (-1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (7, 1),
        (None, None),
    ]


def test_clip_bounds_are_fitted_on_hours_with_known_power(run):
    farm_hours = series(
        ws=[0.0, 10.0, 99.0, 4.0], u=[None, None, 50.0, -50.0], wp=[0.1, 0.2, None, NAN]
    )
    assert run(
        cleaning.clip_fitted_on_known, "ws u", farm_hours=farm_hours
    ) == approx_rows((0.5, None), (4, -50), (9.5, None), (9.5, 50))


def test_value_equal_to_iqr_bound_is_not_an_outlier(run):
    columns = (
        "measure n_values q1 median q3 whisker_low whisker_high notch_low n_outliers"
    )
    rows = run(
        profiling.box_statistics,
        columns,
        farm_hours=series(ws=[-1.1, 2.0, 3.0, 4.0, 7.0]),
    )
    assert rows == approx_rows(("ws", 5, 2, 3, 4, 2, 7, 3 - 3.14 / math.sqrt(5), 1))


def test_predictive_power_is_cross_validated_by_day(run):
    # The absolute errors are 0.1, 0.1, 0.2, 0.2, and 0 for the row that falls back to the median of 0.5.
    readings = {
        0: (1.0, 0.1),
        24: (1.0, 0.2),
        1: (9.0, 0.7),
        25: (9.0, 0.9),
        2: (5.0, 0.5),
        3: (5.0, None),
    }
    farm_hours = [
        make_dated_row(hour, ws=speed, wp=power)
        for hour, (speed, power) in readings.items()
    ]
    rows = run(
        profiling.predictive_power_by_farm,
        "x n_rows model_mae baseline_mae score",
        farm_hours=farm_hours,
    )
    assert rows == approx_rows(("ws", 5, 0.12, 0.26, 7 / 13))


def test_math_features_handle_valid_null_and_out_of_domain_inputs(run):
    columns = (
        "ws_pr3 ws_sqrt ws_frac ws_log ws_exp_sqrt u_sigmoid wd_sin wd_cos40 wd_sin_40"
    )
    farm_hours = series(ws=[-1.0, 4.0], u=[None, 0.0], wd=[270.0, 130.0])
    assert run(features.math_features, columns, farm_hours=farm_hours) == approx_rows(
        (-1, None, None, None, None, None, -1, 0.642788, -0.766044),
        (64, 2, 0.2, 1.609438, 7.389056, 0.5, 0.766044, -0.984808, 1),
    )


def test_calendar_features_handle_year_boundary_and_dst_gap(run):
    timestamps = (
        datetime(2010, 1, 1, 0),
        datetime(2011, 3, 13, 2),
        datetime(2012, 1, 2, 5),
        datetime(2012, 1, 1, 23),
    )
    rows = run(
        features.calendar_features,
        "hour day week month",
        farm_hours=[{"valid_at": ts} for ts in timestamps],
    )
    assert rows == [(0, 1, 53, 1), (2, 13, 10, 3), (5, 2, 1, 1), (23, 1, 52, 1)]


def test_upload_validation_returns_first_matching_verdict(run):
    header = ",".join(["windfarm", *STANDARD_INPUTS])
    line = "wp1" + ",+1.e0" * 38
    bodies = (
        None,
        f"{header}\r\n\n",
        f"{header[1:]}\n{line}",
        f"{header}\n{line}\n\n{line} \n{line},",
        f"\n{header}\r\n{line}",
    )
    uploads = [
        {"file_name": "a.CSV", "body": None},
        *({"file_name": "a.csv", "body": body} for body in bodies),
    ]
    assert run(
        streams.validate_uploads,
        "upload_id verdict n_lines first_bad_line",
        score_uploads=uploads,
    ) == [
        *((0, "not_csv", 0, None), (1, "empty", 0, None), (2, "empty", 0, None)),
        *((3, "missing_columns", 1, None), (4, "bad_line", 3, 2), (5, "ok", 1, None)),
    ]


def test_detects_complete_and_incomplete_forecast_cycles(run):
    complete = [
        make_forecast_row(hour, lead) for hour in range(84) for lead in (1, 13, 25, 37)
    ]
    incomplete = [
        make_forecast_row(0, 1, None, windfarm="wp2"),
        *(make_forecast_row(3, lead, windfarm="wp2") for lead in (1, 2, 3, 4, 48, 49)),
    ]
    columns = "windfarm n_forecasts n_hours n_short_hours n_extra_hours n_absent_hours remainder whole_cycles"
    rows = run(
        deliveries.check_forecast_cycles,
        columns,
        wind_forecasts=complete + complete[:1] + incomplete,
    )
    assert rows == [
        ("wp1", 336, 84, 0, 0, 0, 0, True),
        ("wp2", 6, 2, 1, 1, 2, 6, False),
    ]


def test_date_alignment_counts_matched_and_unmatched_hours(run):
    farm_hours = [
        make_dated_row(0),
        make_dated_row(0),
        make_dated_row(1),
        make_dated_row(0, windfarm="wp2"),
    ]
    predictions = [
        make_dated_row(0, wp1=0.1, wp2=0.1),
        make_dated_row(1, wp1=NAN),
        make_dated_row(2, wp1=0.1, wp3=0.1),
    ]
    columns = "windfarm n_both n_only_table n_only_predicted first_mismatch_at aligned"
    rows = run(
        deliveries.check_date_alignment,
        columns,
        farm_hours=farm_hours,
        prior_predictions=predictions,
    )
    assert rows == [
        ("wp1", 1, 1, 1, at(1), False),
        ("wp2", 1, 0, 0, None, True),
        ("wp3", 0, 0, 1, at(2), False),
    ]


def test_reports_duplicate_and_conflicting_readings(run):
    duplicates = [make_dated_row(0, line_id=50, wp1=0.5)] * 2
    corrected = [
        make_dated_row(1, wp1=0.5, wp2=0.1, wp3=NAN, received_at=at(9)),
        make_dated_row(1, wp1=0.6),
        make_dated_row(2),
    ]
    columns = "valid_at n_rows n_lines n_conflicting_farms winning_line_id"
    rows = run(
        deliveries.check_repeated_targets, columns, power_wide=duplicates + corrected
    )
    assert rows == [(at(0), 2, 1, 0, 50), (at(1), 2, 2, 2, 2)]


def test_coverage_ignores_forecasts_without_wind_speed(run):
    forecasts = [
        make_forecast_row(0, 1, None),
        make_forecast_row(0, 13),
        make_forecast_row(0, 25),
        make_forecast_row(1, 2, NAN),
        make_forecast_row(2, 3),
        make_forecast_row(7, 48),
    ]
    test_hours = [
        make_dated_row(0),
        make_dated_row(0),
        make_dated_row(1),
        make_dated_row(2),
        {"valid_date": 2010023000},
    ]
    columns = "site_id n_wanted n_covered first_uncovered_at worst_lead"
    rows = run(
        deliveries.check_test_coverage,
        columns,
        wind_forecasts=[*forecasts, make_forecast_row(0, 1, site_id=2)],
        test_hours=test_hours,
    )
    assert rows == [(1, 3, 2, at(1), 13), (2, 0, 0, None, None)]


def test_expected_speed_check_fails_when_difference_reaches_tolerance(run):
    def get_speed_failures(spark, data_dir):
        expected_speeds = [(1, "wp1", at(0), 4.009, 5.01), (1, "wp1", at(1), 3.0, None)]
        schema = "site_id bigint, windfarm string, valid_at timestamp_ntz, fresh double, mean double"
        report = data_quality_report(
            spark,
            data_dir,
            f"{data_dir}/report",
            create_single_partition_df(spark, expected_speeds, schema),
        )
        return report["expected_speeds"]

    forecasts = [
        make_forecast_row(0, 1, 9.0),
        make_forecast_row(0, 1, 4.0),
        make_forecast_row(0, 13, 6.0),
        make_forecast_row(1, 2, None),
    ]
    rows = run(
        get_speed_failures, "valid_at strategy actual_ws gap", wind_forecasts=forecasts
    )
    assert rows == [(at(0), "mean", 5.0, 0.01), (at(1), "fresh", None, None)]
