"""CLI tests, from ingesting a site's CSV files to exporting predictions."""

import csv
import json
import os
from datetime import UTC, datetime
from pathlib import Path

import pytest

from gustline.cli import COMMANDS, main
from gustline.names import MEASURES, METERED_FARMS
from gustline.queries import inputs
from gustline.sources.readers import DataFolder, read_table

EXAMPLE_SETTINGS_ARGS = (
    "--settings",
    Path(__file__).parents[1] / "examples" / "settings.toml",
)


@pytest.fixture
def gustline(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it succeeds and returns the printed metrics."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        summary = json.loads(capsys.readouterr().out or "{}")
        output_folders = (
            folder
            for folders in summary.pop("folders", {}).values()
            for folder in folders
        )
        assert all(
            any(Path(folder.removeprefix("file://")).glob("part-*"))
            for folder in output_folders
        )
        return summary

    return run_command


def write_site_files(folder, forecasts, readings, test_hours):
    files = {
        **{
            f"{farm}.csv": [("date", "hors", *MEASURES), *lines]
            for farm, lines in forecasts.items()
        },
        "train.csv": [("date", *METERED_FARMS), *readings],
        "test.csv": [("date",), *test_hours],
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        with open(folder / name, "w", newline="") as file:
            csv.writer(file).writerows(lines)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: gustline {command}" in capsys.readouterr().out


def test_user_errors_exit_with_message_instead_of_traceback(spark, tmp_path, capsys):
    assert (
        main(
            [
                "predict",
                f"{tmp_path}/predict",
                f"{tmp_path}/models",
                f"{tmp_path}/output",
            ]
        )
        == 2
    )
    assert "has no model power" in capsys.readouterr().err
    assert main(["clip", f"{tmp_path}/hours", f"{tmp_path}/output"]) == 2
    assert f"{tmp_path}/hours" in capsys.readouterr().err


def test_load_files_ingests_csv_and_newer_file_supersedes_older(
    spark, gustline, tmp_path
):
    site_dir = tmp_path / "files" / "site-07"
    raw_dir = tmp_path / "raw"
    modified_at = datetime(2011, 3, 13, 2, 30)
    # The non-numeric values are synthetic test data.
    lines = [(2011010100, 1, "", "NaN", 5.0, "n/a"), ("yesterday", 2, 0, 0, 0, 0)]
    write_site_files(
        site_dir,
        {"wp2": lines},
        [(2011010101, 0.1, 0.2, "", "", "", "")],
        [(2011010101,), (2011010101,)],
    )
    os.utime(site_dir / "wp2.csv", (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
    gustline("load-files", tmp_path / "files", raw_dir)
    assert {
        row.received_at for row in DataFolder(spark, raw_dir).forecast_lines().collect()
    } == {modified_at}
    assert gustline("quarantine", raw_dir, tmp_path / "quarantine") == {
        "n_unusable_lines": 1
    }
    assert inputs.merged(spark, raw_dir).collect() == [
        (7, "wp2", datetime(2011, 1, 1, 1), 1, None, None, 5.0, None, 0.2)
    ]

    (site_dir / "wp2.csv").write_text("date,hors,u,v,ws,wd\n2011010100,1,0,0,6,0\n")
    gustline("load-files", tmp_path / "files", raw_dir)
    assert inputs.merged(spark, raw_dir).select("ws", "wp").collect() == [(6.0, 0.2)]
    assert DataFolder(spark, raw_dir).test_hours().count() == 2


def test_end_to_end_from_site_files_to_exported_predictions(
    spark, gustline, odd_tables, tmp_path
):
    def select_rows(table, *columns, **filters):
        matching_rows = (
            row
            for row in odd_tables[table]
            if {"site_id": 1, **filters}.items() <= row.items()
        )
        return [[row[column] for column in columns] for row in matching_rows]

    def get_paths(*names):
        return [tmp_path / name for name in names]

    forecasts = {
        farm: select_rows(
            "wind_forecasts", "issue_date", "hors", *MEASURES, windfarm=farm
        )
        for farm in ("wp1", "wp2")
    }
    readings = select_rows("power_wide", "valid_date", *METERED_FARMS)
    test_hours = select_rows("test_hours", "valid_date")
    write_site_files(tmp_path / "files" / "1", forecasts, readings, test_hours)

    gustline("load-files", *get_paths("files", "raw"))
    gustline("merge", *get_paths("raw", "merged", "hours"))
    gustline("reduce", *get_paths("merged", "reduced"))
    gustline("clip", *get_paths("reduced", "clipped"))
    assert gustline(
        "features", *get_paths("clipped", "featured"), *EXAMPLE_SETTINGS_ARGS
    ) == {"warmup_rows": 24}
    gustline("split", *get_paths("featured", "train", "predict"))
    train_summary = gustline(
        "train", *get_paths("train", "models", "report"), *EXAMPLE_SETTINGS_ARGS
    )
    assert train_summary["model"] == "power@1" and train_summary["train_mae"] < 0.1
    gustline("promote", *get_paths("models"), "power@1", "staging")
    predict_summary = gustline(
        "predict",
        *get_paths("predict", "models", "predictions"),
        "--model",
        "power@staging",
    )
    assert (
        predict_summary["n_predictions"] > 200
        and predict_summary["first_at"] == "2011-01-01 01:00:00"
    )
    gustline("export", *get_paths("predictions", "raw/test_hours.parquet", "wide"))
    assert (
        read_table(spark, tmp_path / "wide").dropna(subset=["wp1", "wp2"]).count() > 80
    )

    gustline("stream-merge", *get_paths("raw", "stream"))
    assert (
        read_table(spark, tmp_path / "stream" / "merged").count()
        == read_table(spark, tmp_path / "merged").count()
    )
