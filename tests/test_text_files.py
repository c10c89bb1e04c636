"""Tests for the CSV ingestion and export jobs. The malformed files used here are synthetic."""

from datetime import datetime
from pathlib import Path
from urllib.parse import quote

import pytest

from gustline.operators.forecasts import get_latest_forecasts
from gustline.plans import deliveries, modelling, preparation
from gustline.queries import cleaning_sql, inputs, models, streams_sql
from gustline.settings import Settings, UploadSettings
from gustline.sources import schemas
from gustline.sources.formats import save
from gustline.sources.readers import DataFolder, read_table
from gustline.sources.table import PartitionedTable, Table
from tests.brute_force import (
    ReferenceRidge,
    assert_close,
    in_order,
    filter_training_rows,
    subset,
    load_valid_upload_lines,
)
from tests.support import assert_same_rows, run_sql, override_spark_conf


def write_files(folder, contents_by_name):
    for name, body in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())
    return folder


def test_reports_malformed_lines_cells_and_files(spark, tmp_path):
    farm_lines = [
        "\ufeffws,date,remark,hors,ws",
        "2.5e-1,+2011010100,x,+3,9",
        "",
        "5,5,2011010100,x,1,9",
    ]
    farm_lines += ["inf,2.01E+09,x,99999999999,9", "NaN,,x,12h,9"]
    files = {
        "site 7/10@20110313T023000.000001@wp12.csv": "\r\n".join(farm_lines),
        "site 7/9@20120101T000000.000000@wp12.csv": "date\n0",
        "site=-8/11@train.csv": "date,wp2,hors\n2011010101,0.5,ERR\n",
        "site=-8/12@test.csv": "date\n2011010101\n2011010101",
        "site=-8/13@WP1.CSV": "date\n1",
        "site=-8/14@wp2%20%281%29.csv": "date\n1",
        "site=-8/15@wp1.csv": "",
        "site=-8/16@test.csv": "date;x\n1;2",
        "17@test.csv": "date\n1",
    }
    result = deliveries.load_site_files(
        spark, write_files(tmp_path / "files", files), tmp_path / "raw"
    )
    assert result.facts == {
        "n_files": 9,
        "n_lines": 7,
        "n_skipped_files": 5,
        "n_skipped_lines": 1,
        "n_unreadable_cells": 4,
    }
    columns = (
        "file_id",
        "line_no",
        "site_id",
        "windfarm",
        "raw_date",
        "hors",
        "ws",
        "wp2",
        "n_unreadable",
    )
    assert result.details["lines"].orderBy("line_id").select(*columns).collect() == [
        (9, 1, 7, "wp12", 0, None, None, None, 0),
        (10, 1, 7, "wp12", 2011010100, 3, 0.25, None, 0),
        (10, 3, 7, "wp12", None, None, None, None, 3),
        (10, 4, 7, "wp12", None, None, None, None, 1),
        (11, 1, -8, None, 2011010101, None, None, 0.5, 0),
        *(
            (12, line_no, -8, None, 2011010101, None, None, None, 0)
            for line_no in (1, 2)
        ),
    ]
    assert sorted(
        result["quarantine"].select("file_id", "line_no", "reason").collect()
    ) == [
        *((10, 2, "field_count"), (13, 0, "unknown_name"), (14, 0, "unknown_name")),
        *((15, 0, "empty"), (16, 0, "no_date_column"), (17, 0, "no_site")),
    ]
    assert [
        result[table].count()
        for table in ("wind_forecasts", "power_wide", "test_hours")
    ] == [4, 1, 2]
    assert result["wind_forecasts"].filter("hors = 3").first().received_at == datetime(
        2011, 3, 13, 2, 30, 0, 1
    )


def test_later_lines_take_precedence_and_load_is_idempotent_after_failure(
    spark, tmp_path, monkeypatch
):
    lines = "\n".join(
        f"2011010100,{lead_hours},{speed}"
        for speed in (1, 2)
        for lead_hours in range(1, 49)
    )
    raw_folder = tmp_path / "raw"
    input_folder = write_files(
        tmp_path / "files",
        {"1/wp1.csv": f"date,hors,ws\n{lines}", "1/test.csv": "date\n1"},
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "add_new", lambda *_: 1 / 0)
        deliveries.load_site_files(spark, input_folder, raw_folder)
    result = deliveries.load_site_files(
        spark, write_files(input_folder, {"0/test.csv": "date\n2"}), raw_folder
    )
    assert [
        row.ws for row in get_latest_forecasts(result["wind_forecasts"]).collect()
    ] == [2.0] * 48
    assert result["wind_forecasts"].distinct().count() == 96
    assert (
        result["test_hours"].count()
        == result["test_hours"].select("test_id").distinct().count()
        == 2
    )

    paths_before = set(raw_folder.rglob("*"))
    assert (
        deliveries.load_site_files(spark, input_folder, raw_folder).facts["n_files"]
        == 0
    )
    assert set(raw_folder.rglob("*")) == paths_before


def test_file_scoring_matches_upload_scoring(spark, odd_tables, odd_folder, tmp_path):
    def build_file_name(upload):
        return f"{upload['upload_id']}@{quote('größe +' + upload['file_name']) if upload['file_name'] else ''}"

    contents_by_name = {
        build_file_name(upload): upload["body"] or ""
        for upload in odd_tables["score_uploads"]
    }
    input_folder = write_files(
        tmp_path / "files",
        {
            name: body.replace("ws_wd_sin,", "ws-wd_sin,")
            for name, body in contents_by_name.items()
        },
    )
    model_folder, _ = models.train_and_save(
        spark, inputs.train(spark, odd_folder), models.PLAIN_RIDGE
    )
    settings = Settings(uploads=UploadSettings({"ws-wd_sin": "ws_wd_sin"}))
    result = modelling.score_files(
        spark, input_folder, model_folder, tmp_path / "scored", settings=settings
    )

    actual = in_order(result["predictions"], "file_id", "line_no")
    lines = load_valid_upload_lines(odd_folder)
    assert (
        actual.iloc[:, 1:4].values.tolist()
        == lines[["upload_id", "line_no", "windfarm"]].values.tolist()
    )
    assert_close(
        actual.prediction,
        ReferenceRidge(filter_training_rows(subset(odd_folder, "train"))).predict(
            lines
        ),
    )
    validation_sql = f"SELECT upload_id AS file_id, n_lines, verdict, first_bad_line FROM ({streams_sql.VALIDATE_UPLOADS})"
    assert_same_rows(
        result["quarantine"].drop("path"),
        run_sql(f"{validation_sql} WHERE verdict <> 'ok'", odd_folder),
    )


def test_history_export_fills_from_csv_and_sorts_across_files(
    spark, odd_folder, tmp_path
):
    paths = {
        table: f"{tmp_path}/{table}" for table in ("farm_hours", "prior_predictions")
    }
    for table, path in paths.items():
        save(spark.read.parquet(DataFolder(spark, odd_folder).path(table)), path, "csv")
    with override_spark_conf(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 4}
    ):
        result = preparation.export_power_history(
            spark, *paths.values(), tmp_path / "history"
        )
    assert_same_rows(
        result["history"], run_sql(cleaning_sql.ATTACH_PREDICTIONS, odd_folder)
    )

    (folder,) = Table(spark, tmp_path / "history").data_folders()
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("*.csv"))
    ]
    assert [lines[0] for lines in lines_per_file] == [
        "site_id,windfarm,valid_at,wp,wp_pred,origin"
    ] * 4
    sort_keys = [
        (int(site), hour, farm)
        for lines in lines_per_file
        for site, farm, hour, *_ in (line.split(",") for line in lines[1:])
    ]
    assert sort_keys == sorted(sort_keys) and sort_keys[0] == (
        11,
        "2010-12-05 00:00:00",
        "wp1",
    )
    assert result.folders == {"history": [f"file://{folder}"]}


def test_read_table_preserves_undeclared_csv_columns(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "hours.csv": "ws,valid_at,side,windfarm,site_id\nNaN,2011-03-13 02:00:00,d3,07,1\n"
        },
    )
    df = read_table(spark, tmp_path / "hours.csv", schemas.KEYED_HOURS)
    assert (
        df.collect() == [(None, datetime(2011, 3, 13, 2), "d3", "07", 1)]
        and dict(df.dtypes)["ws"] == "double"
    )
