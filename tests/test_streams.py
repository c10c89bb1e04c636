"""Tests that streaming jobs converge to the batch result regardless of file arrival order or interruptions."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gustline.errors import ConfigurationError
from gustline.features import FeatureSpec, Smooth
from gustline.operators.selection import select_predict_rows
from gustline.plans.chain import build_features_from_merged
from gustline.plans.modelling import score_hours
from gustline.queries import (
    deliveries_sql,
    features_sql,
    inputs,
    models,
    streams,
    streams_sql,
)
from gustline.settings import Settings, StreamSettings
from gustline.sources.table import PartitionedTable
from gustline.streaming.features import SeriesFeatures
from gustline.streaming.forecasts import FreshestForecasts, LivePredictions, MergedData
from gustline.streaming.uploads import BacktestUploads, DailyUploadErrors, ScoreUploads
from tests import made_up
from tests.brute_force import (
    FARM_HOUR,
    ReferenceRidge,
    assert_close,
    in_order,
    filter_training_rows,
    subset,
    load_valid_upload_lines,
)
from tests.support import assert_same_rows, get_fixture_folder, run_sql


@pytest.fixture
def stream(tmp_path, monkeypatch):
    """Return a runner that starts a new job per batch of files, failing the second at its last step and retrying."""

    def run_batches(make_job, *batches):
        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                made_up.deliver(tmp_path / "arrivals", table, rows)
            if batch_index == 1:
                run_with_injected_failure(
                    make_job(f"{tmp_path}/arrivals", f"{tmp_path}/output")
                )
            job = make_job(f"{tmp_path}/arrivals", f"{tmp_path}/output")
            job.run()
        return job

    def run_with_injected_failure(job):
        def fail(*args, **kwargs):
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            # Upserts fail before the write, leaving the state tables ahead of the output; appends fail after it.
            patch.setattr(job.output, "replace", fail)
            patch.setattr(
                job.output,
                "add_new",
                lambda df: fail(
                    PartitionedTable.replace(job.output, job.output.unseen(df))
                ),
            )
            job.run()

    return run_batches


@pytest.fixture(scope="module")
def ridge_folder(spark, odd_folder):
    return models.train_and_save(
        spark, inputs.train(spark, odd_folder), models.PLAIN_RIDGE
    )[0]


@pytest.fixture(scope="module")
def ridge(odd_folder):
    return ReferenceRidge(filter_training_rows(subset(odd_folder, "train")))


@pytest.fixture
def stream_uploads(spark, stream, odd_tables, ridge_folder):
    def run_job(job_class):
        batches = (
            {"score_uploads": rows}
            for rows in split_into_overlapping_batches(odd_tables["score_uploads"])
        )
        return stream(
            lambda source, output: job_class(spark, source, ridge_folder, output),
            *batches,
        )

    return run_job


@pytest.fixture
def folders_read(monkeypatch):
    """Record every scanned PartitionedTable partition as a tuple of table name and partition values."""
    scanned = set()
    original_scan = PartitionedTable._scan

    def record_scan(table, state, partitions):
        scanned.update(
            (
                table.folder.rpartition("/")[2],
                *map(int, re.findall(r"=(\d+)", partition)),
            )
            for partition in partitions
        )
        return original_scan(table, state, partitions)

    monkeypatch.setattr(PartitionedTable, "_scan", record_scan)
    return scanned


def split_into_overlapping_batches(rows):
    return rows[::3], rows[1::3], rows[2::3] + rows[::6]


def make_forecast_and_meter_batches(tables):
    """Build batches in which meter readings start before the first forecast and continue after the last."""
    first, second, third = split_into_overlapping_batches(tables["power_wide"])
    forecasts = tables["wind_forecasts"]
    return (
        {"power_wide": first, "wind_forecasts": []},
        {"power_wide": second, "wind_forecasts": forecasts[::2]},
        {"wind_forecasts": forecasts[1::2] + forecasts[::10]},
        {"power_wide": third},
    )


def test_freshest_forecasts_match_batch_result(spark, stream, odd_tables, odd_folder):
    batches = (
        {"wind_forecasts": rows}
        for rows in split_into_overlapping_batches(odd_tables["wind_forecasts"])
    )
    job = stream(lambda *folders: FreshestForecasts(spark, *folders), *batches)
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_FRESHEST_FORECAST, odd_folder)
    )


def test_running_stream_retracts_forecast_when_revision_has_no_speed(spark, tmp_path):
    def make_line(line_id, issue_date, lead_hours, speed):
        common_fields = {
            "site_id": 1,
            "windfarm": "wp1",
            "received_at": datetime(2011, 1, 1),
        }
        return {
            **common_fields,
            "line_id": line_id,
            "issue_date": issue_date,
            "hors": lead_hours,
            "ws": speed,
        }

    batches = [
        ([make_line(1, 2011010100, 13, 5.0), make_line(2, 2011010112, 1, 6.0)], [6.0]),
        ([make_line(3, 2011010112, 1, None)], [5.0]),
        (
            [
                make_line(4, 2011010100, 13, float("nan")),
                make_line(2, 2011010112, 1, 6.0),
            ],
            [],
        ),
    ]
    made_up.deliver(tmp_path, "wind_forecasts", [])
    settings = Settings(
        stream=StreamSettings(interval="100 milliseconds", max_files_per_batch=1)
    )
    job = FreshestForecasts(spark, tmp_path, tmp_path / "output", settings)
    query = job.start()
    try:
        for lines, expected_speeds in batches:
            made_up.deliver(tmp_path, "wind_forecasts", lines)
            # Wait twice: the first call can return after a trigger that listed the folder before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert [row.ws for row in job.result().collect()] == expected_speeds
    finally:
        query.stop()


def test_merged_data_matches_batch_result(spark, stream, odd_tables, odd_folder):
    job = stream(
        lambda *folders: MergedData(spark, *folders),
        *make_forecast_and_meter_batches(odd_tables),
    )
    assert_same_rows(job.result(), run_sql(deliveries_sql.MERGE_DATA, odd_folder))
    quarantine_sql = f"FROM ({deliveries_sql.QUARANTINE_RAW_ROWS}) WHERE source_table <> 'test_hours'"
    assert_same_rows(job.quarantine.read(), run_sql(quarantine_sql, odd_folder))


def test_live_predictions_match_reference_model(spark, stream, odd_tables, odd_folder):
    train, predict = (
        subset(odd_folder, name, features_sql.RAW_TO_TRAIN_PREDICT)
        for name in ("train", "predict")
    )
    expected = ReferenceRidge(filter_training_rows(train)).predict(predict)
    model_folder, _ = models.train_and_save(
        spark, inputs.build_live_train_table(spark, odd_folder), models.PLAIN_RIDGE
    )
    job = stream(
        lambda source, output: LivePredictions(spark, source, model_folder, output),
        *make_forecast_and_meter_batches(odd_tables),
    )
    for result_df in (
        job.result(),
        streams.stream_forecasts_to_predictions(spark, odd_folder),
    ):
        actual = in_order(result_df)
        assert actual[FARM_HOUR].equals(predict[FARM_HOUR])
        assert_close(actual.ws, predict.ws)
        assert_close(actual.wp, expected)


def test_late_arriving_hours_update_subsequent_features(
    spark, stream, odd_tables, odd_folder
):
    def get_batch_index(row):
        valid_at = row["valid_at"]
        is_first_hour = valid_at == made_up.ARCHIVED_SITES[row["site_id"]][0]
        return (
            3
            if is_first_hour
            else (
                2
                if valid_at.day == 22 and valid_at.hour < 3
                else int(valid_at.year == 2011)
            )
        )

    batches = (
        {
            "farm_hours": [
                row for row in odd_tables["farm_hours"] if get_batch_index(row) == n
            ]
        }
        for n in range(4)
    )
    job = stream(
        lambda *folders: SeriesFeatures(
            spark, *folders, Settings(features=streams.SPEED_FEATURES)
        ),
        *batches,
    )
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_SERIES_FEATURES, odd_folder)
    )
    recent_df = job.output.read("version").filter(
        "valid_at > TIMESTAMP_NTZ '2011-01-05'"
    )
    assert recent_df.filter("version > 2").isEmpty()


def test_micro_batch_scans_only_nearby_partitions_except_across_gaps(
    spark, tmp_path, folders_read
):
    def make_hours(site, *starts):
        timestamps = (
            datetime(*start) + timedelta(hours=hour)
            for start in starts
            for hour in range(400)
        )
        return [
            {
                "site_id": site,
                "windfarm": "wp1",
                "valid_at": timestamp,
                "ws": timestamp.hour + timestamp.day / 7,
            }
            for timestamp in timestamps
        ]

    old = (2009, 8, 1)
    middle = (2011, 2, 1)
    recent = (2012, 2, 1)
    # Site 9 resumes after a one-year gap. Site 5 has no new data, but its ID falls between the two sites that do.
    first_batch = (
        make_hours(1, old, middle, recent)[:-2]
        + make_hours(5, old, recent)
        + make_hours(9, old, middle)
    )
    second_batch = make_hours(1, recent)[-2:] + make_hours(9, recent)[:2]
    job = SeriesFeatures(
        spark, tmp_path, tmp_path / "output", Settings(features=streams.SPEED_FEATURES)
    )
    for rows in (first_batch, second_batch):
        made_up.deliver(tmp_path, "farm_hours", rows)
        folders_read.clear()
        job.start().awaitTermination()
    assert {site for _, site, *_ in folders_read} == {1, 9}
    assert {folder for folder in folders_read if folder[:2] == ("hours", 1)} == {
        ("hours", 1, 2 * 2012)
    }
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_SERIES_FEATURES, tmp_path)
    )


def test_recomputes_only_later_hours_of_affected_farms_when_bounds_are_unchanged(
    spark, odd_tables, ridge_folder, tmp_path, folders_read
):
    def make_resent_lines(site, farm, issue_date):
        matching_lines = (
            line
            for line in lines
            if (line["site_id"], line["windfarm"], line["issue_date"])
            == (site, farm, issue_date)
        )
        return [line | {"line_id": 10**6 + line["line_id"]} for line in matching_lines]

    job = LivePredictions(spark, tmp_path, ridge_folder, tmp_path / "output")
    lines = odd_tables["wind_forecasts"]
    made_up.deliver(tmp_path, "power_wide", odd_tables["power_wide"])
    made_up.deliver(tmp_path, "wind_forecasts", lines)
    initial_df = job.run()
    made_up.deliver(
        tmp_path,
        "wind_forecasts",
        make_resent_lines(1, "wp2", 2011010500)
        + make_resent_lines(3, "wp3", 2009070300),
    )
    folders_read.clear()
    job.start().awaitTermination()
    assert {site for _, site, *_ in folders_read} == {1, 3}
    recomputed_df = (
        job.output.read("version")
        .filter("version = 2")
        .groupBy("site_id", "windfarm")
        .agg({"valid_at": "min"})
    )
    assert recomputed_df.collect() == [(1, "wp2", datetime(2011, 1, 5, 1))]
    assert_same_rows(job.result(), initial_df)


def test_streaming_rejects_smoothing_features(spark, tmp_path):
    with pytest.raises(ConfigurationError, match="smoothing"):
        SeriesFeatures(
            spark,
            tmp_path,
            tmp_path,
            Settings(features=FeatureSpec((Smooth(("ws",), 0.2),))),
        )


def test_valid_upload_lines_are_scored_exactly_once(stream_uploads, odd_folder, ridge):
    job = stream_uploads(ScoreUploads)
    lines = load_valid_upload_lines(odd_folder)
    actual = in_order(job.result(), "upload_id", "line_no")
    assert (
        actual.drop(columns="prediction").values.tolist()
        == lines[actual.columns[:-1]].values.tolist()
    )
    assert_close(actual.prediction, ridge.predict(lines))
    rejected_uploads = run_sql(
        f"FROM ({streams_sql.VALIDATE_UPLOADS}) WHERE verdict <> 'ok'", odd_folder
    )
    assert_same_rows(job.quarantine.read(), rejected_uploads)


def test_backtest_computes_mae_per_labelled_upload(stream_uploads, odd_folder, ridge):
    job = stream_uploads(BacktestUploads)
    lines = load_valid_upload_lines(odd_folder, ("date", "wp"))
    actual = in_order(job.result(), "upload_id", "line_no")
    assert (
        actual.iloc[:, :3].values.tolist()
        == lines[["upload_id", "line_no", "date"]].values.tolist()
    )
    assert_close(actual.wp, lines.wp)
    assert_close(
        actual.upload_mae,
        (ridge.predict(lines) - lines.wp)
        .abs()
        .groupby(lines.upload_id)
        .transform("mean"),
    )
    assert job.upload_errors.read().count() == lines.upload_id.nunique()


def test_daily_errors_weight_all_lines_equally(stream_uploads, odd_folder, ridge):
    lines = load_valid_upload_lines(odd_folder, ("date", "wp")).dropna(subset="wp")
    lines = lines.assign(
        gap=(ridge.predict(lines) - lines.wp).abs(), square=lambda pdf: pdf.gap**2
    )
    daily_groups = lines.groupby(["site_id", lines.received_at.dt.date])
    expected = daily_groups.agg(
        {"upload_id": "nunique", "line_no": "size", "gap": "mean", "square": "mean"}
    )
    actual = in_order(
        stream_uploads(DailyUploadErrors).result(), "site_id", "received_on"
    )
    assert list(zip(actual.site_id, actual.received_on, strict=True)) == list(
        expected.index
    )
    assert_close(actual.iloc[:, 2:], expected)


def test_upload_streams_on_fixture_data(spark):
    folder = get_fixture_folder("sf0.001")
    labelled_lines = load_valid_upload_lines(folder, ("date", "wp"))
    scored = in_order(
        streams.stream_score_uploads(spark, folder), "upload_id", "line_no"
    )
    backtested = in_order(
        streams.stream_test_uploads(spark, folder), "upload_id", "line_no"
    )
    assert (len(scored), len(backtested)) == (
        len(load_valid_upload_lines(folder)),
        len(labelled_lines),
    )
    assert scored[["prediction", "ws"]].corr("spearman").iloc[0, 1] > 0.6
    assert_close(
        backtested.prediction,
        backtested[["upload_id", "line_no"]].merge(scored).prediction,
    )

    daily_errors = in_order(streams.stream_upload_errors(spark, folder), "site_id")
    overall_mae = (
        daily_errors.mae * daily_errors.n_lines
    ).sum() / daily_errors.n_lines.sum()
    assert_close(
        overall_mae,
        ReferenceRidge(filter_training_rows(subset(folder, "train"))).errors(
            labelled_lines
        )[0],
    )


def test_first_live_predictions_batch_skips_forecast_lookup(
    spark, odd_folder, ridge_folder, tmp_path, monkeypatch
):
    job = LivePredictions(spark, odd_folder, ridge_folder, str(tmp_path))
    monkeypatch.setattr(job.forecasts, "lookup", None)
    predict_df = select_predict_rows(
        build_features_from_merged(inputs.merged(spark, odd_folder))
    )
    assert_same_rows(job.run(), score_hours(predict_df, job.model).drop("scored"))
