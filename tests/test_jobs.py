"""Tests for job outputs and reported metrics, including reuse of outputs across runs."""

import json
from dataclasses import replace
from importlib import import_module
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from gustline.errors import ConfigurationError, DataError
from gustline.features import FeatureSpec, Lags
from gustline.functions.times import timestamp
from gustline.models.settings import ForestSettings, ModelSettings
from gustline.operators.clipping import ClipSettings
from gustline.operators.reduction import ReductionSettings
from gustline.operators.selection import Selection
from gustline.plans import checks, modelling, preparation, reports
from gustline.queries import deliveries_sql, inputs, reduction_sql
from gustline.settings import (
    AttachSettings,
    CheckSettings,
    ExplorationSettings,
    ImportanceSettings,
    Settings,
)
from gustline.sources.readers import DataFolder, read_table
from gustline.sources.table import Table
from tests.brute_force import assert_close, in_order
from tests.support import assert_same_rows, run_sql

# A minimal feature spec keeps the many job runs in this module fast.
SMALL_SETTINGS = Settings(
    features=FeatureSpec((Lags("ws", (1, 3)),), drop=("u", "v", "wd", "hors")),
    model=ModelSettings(inputs=Selection()),
)


@pytest.fixture(scope="module")
def prepared(spark, odd_folder, tmp_path_factory):
    return preparation.raw_to_train_predict(
        spark, odd_folder, tmp_path_factory.mktemp("prepared"), SMALL_SETTINGS
    )


def assert_same_tables(result, expected):
    for name in ("train", "predict"):
        assert_same_rows(result[name], expected[name])


def test_merge_writes_test_hours_and_counts_quarantined_rows(
    spark, odd_folder, empty_folder, tmp_path
):
    outputs = f"{tmp_path}/merged", f"{tmp_path}/hours"
    result = preparation.merge_data(spark, odd_folder, *outputs)
    assert_same_rows(
        read_table(spark, outputs[1]),
        run_sql(deliveries_sql.PARSE_TEST_HOURS, odd_folder),
    )
    assert result.facts == {
        "n_unusable_lines": len(run_sql(deliveries_sql.QUARANTINE_RAW_ROWS, odd_folder))
    }
    preparation.merge_data(spark, empty_folder, *outputs)
    assert all(read_table(spark, output).isEmpty() for output in outputs)


def test_data_quality_report_counts_violations(spark, odd_folder, tmp_path):
    def count_where(sql, condition):
        return len(run_sql(f"FROM ({sql}) WHERE {condition}", odd_folder))

    report = checks.data_quality_report(spark, odd_folder, tmp_path)
    assert report.facts == {
        "raw_lines": count_where(deliveries_sql.QUARANTINE_RAW_ROWS, "true"),
        "forecast_cycles": count_where(
            deliveries_sql.CHECK_FORECAST_CYCLES, "remainder > 0"
        ),
        "repeated_targets": count_where(
            deliveries_sql.CHECK_REPEATED_TARGETS, "n_conflicting_farms > 0"
        ),
        "test_coverage": count_where(
            deliveries_sql.CHECK_TEST_COVERAGE, "first_uncovered_at IS NOT NULL"
        ),
        "date_alignment": count_where(
            deliveries_sql.CHECK_DATE_ALIGNMENT, "NOT aligned"
        ),
    }
    # Site 4 has a single raw row, which is invalid.
    check_results = {
        row.check_name: row[2:]
        for row in report["verdicts"].filter("site_id = 4").collect()
    }
    assert check_results == dict.fromkeys(report.facts, (0, None, True)) | {
        "raw_lines": (1, None, False)
    }


def test_selected_checks_can_fail_job_after_writing_report(spark, odd_folder, tmp_path):
    def run_checks(*names):
        checks.data_quality_report(
            spark,
            odd_folder,
            tmp_path,
            settings=Settings(checks=CheckSettings(names, fail=True)),
        )

    with pytest.raises(DataError, match="failed: raw_lines"):
        run_checks("raw_lines")
    assert {path.name for path in tmp_path.iterdir()} == {"raw_lines", "verdicts"}
    for name, message in (
        ("speeds", "unknown check"),
        ("expected_speeds", "need expectations"),
    ):
        with pytest.raises(ConfigurationError, match=message):
            run_checks(name)


def test_aggregate_weather_reports_dropped_hours(spark, odd_folder, tmp_path):
    merged = inputs.merged(spark, odd_folder)
    n_hours = merged.select("site_id", "windfarm", "valid_at").distinct().count()
    statements = {
        (): reduction_sql.AGGREGATE_WEATHER,
        ("thinned_average",): reduction_sql.AGGREGATE_WEATHER_MEAN,
    }
    for strategy, sql in statements.items():
        settings = Settings(reduction=ReductionSettings(all_hours=strategy))
        result = preparation.aggregate_weather(spark, merged, tmp_path, settings)
        assert result.facts["n_hours"] == n_hours
        assert result.facts["n_lost_hours"] == n_hours - len(run_sql(sql, odd_folder))
    assert (
        result.facts["n_farms_with_broken_cycles"]
        == read_table(spark, f"{tmp_path}/broken_cycles").count()
        > 0
    )


def test_jobs_resolve_custom_strategies_by_name(spark, odd_folder, tmp_path):
    import_module("gustline.queries.extensions")
    settings = Settings(
        reduction=ReductionSettings(all_hours=("lead_weighted",)),
        clip=ClipSettings("three_sigma"),
    )
    merged = inputs.merged(spark, odd_folder).filter("site_id = 1 AND windfarm = 'wp1'")
    reduced = tmp_path / "reduced"
    speeds = in_order(
        preparation.aggregate_weather(spark, merged, reduced, settings)["reduced"]
    ).ws
    clipped = in_order(
        preparation.clip_outliers(spark, reduced, tmp_path / "clipped", settings)[
            "clipped"
        ]
    ).ws
    assert clipped.max() < speeds.max()
    assert_close(
        clipped,
        speeds.clip(
            *(speeds.mean() + sigmas * speeds.std(ddof=0) for sigmas in (-3, 3))
        ),
    )


def test_predict_table_excludes_target_column(prepared):
    assert prepared["predict"].columns == [
        name for name in prepared["train"].columns if name != "wp"
    ]


def test_exported_predictions_can_be_attached_in_a_later_run(
    spark, odd_folder, prepared, tmp_path
):
    predictions = prepared["predict"].withColumn("wp", col("ws") / 13)
    requested_hours = DataFolder(spark, odd_folder).test_hours()
    exported = modelling.export_predictions(
        spark, predictions, requested_hours, tmp_path / "wide"
    )
    header, *lines = next((tmp_path / "wide").rglob("*.csv")).read_text().splitlines()
    assert header == "site_id,valid_at,wp1,wp2,wp3,wp4,wp5,wp6" and lines == sorted(
        lines
    )
    assert 0 < exported.facts["n_hours_without_prediction"] < exported.facts["n_hours"]

    settings = replace(SMALL_SETTINGS, attach=AttachSettings(f"{tmp_path}/wide"))
    second_run = preparation.raw_to_train_predict(
        spark, odd_folder, f"{tmp_path}/again", settings
    )
    filled = second_run["predict"].dropna(subset=["wp_pred"])
    assert 0 < filled.count() == filled.filter("wp_pred = ws / 13").count()
    assert second_run["train"].filter("NOT wp_pred <=> wp").isEmpty()


def test_exploratory_report_writes_selected_sections(spark, prepared, tmp_path):
    exploration = ExplorationSettings(
        Selection(include=("ws", "ws_l1")), sections=("lines", "density")
    )
    reports.exploratory_report(
        spark, prepared["train"], tmp_path, Settings(exploration=exploration)
    )
    row_counts = {
        path.name: read_table(spark, str(path)).count() for path in tmp_path.iterdir()
    }
    assert row_counts == {"lines": 3 * 3, "density": 3 * 3 * 200}
    with pytest.raises(ConfigurationError, match="unknown column: hour"):
        reports.exploratory_report(spark, prepared["train"], tmp_path)


def test_importance_report_supports_predictive_power_and_csv_export(
    spark, prepared, tmp_path
):
    importance = ImportanceSettings(
        forest=ForestSettings(trees=3, max_depth=3), repeats=2, predictive_power=True
    )
    result = reports.importance_report(
        spark, prepared["train"], tmp_path, Settings(importance=importance)
    )
    assert (result["importance"].count(), result["predictive_power"].count()) == (
        4,
        5 * 5,
    )
    exported = reports.export_as_csv(spark, f"{tmp_path}/importance", f"{tmp_path}/csv")
    assert len(json.loads(exported["csv"].first().drops)) == 2 and any(
        Path(exported.facts["folder"]).glob("*.csv")
    )
