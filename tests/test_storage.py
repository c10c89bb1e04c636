"""Tests for table storage, version logs, readers and intermediate results."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log1p, pmod, raise_error, when

from gustline.errors import DataError
from gustline.names import FARM_HOUR
from gustline.sources import schemas
from gustline.sources.farm_files import read_farm_files, write_farm_files
from gustline.sources.files import VersionLog
from gustline.sources.formats import create_single_partition_df
from gustline.sources.readers import DataFolder, read_table
from gustline.sources.scratch import (
    cached,
    materialize,
    materialized,
    create_scratch_folder,
)
from gustline.sources.table import (
    PartitionedTable,
    PartitionSpec,
    Table,
    partition_by_months,
    split_and_write,
)
from tests.support import (
    assert_same_rows,
    make_hourly_series,
    physical_plan,
    override_spark_conf,
)

KEY_PARTITIONING = PartitionSpec("key", "key div 1000")


def pairs(spark, rows):
    return create_single_partition_df(spark, rows, "key bigint, value bigint")


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_overwrite_replaces_table_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = Table(spark, tmp_path)
    table.write(pairs(spark, [(1, 1)]))
    original_folders = table.data_folders()
    table.write(pairs(spark, [(2, 2)]))
    assert content(table) == [(2, 2)]
    assert table.superseded_folders() == original_folders
    assert Path(original_folders[0]).exists() and (tmp_path / "notes.txt").exists()


def test_failed_or_rejected_write_preserves_previous_version(spark, tmp_path):
    def reject_write(written_df):
        raise DataError("not good enough")

    table = Table(spark, tmp_path)
    table.write(pairs(spark, [(1, 1)]))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).select(
                "id", when(col("id") == 8, raise_error("stop")).otherwise(0)
            )
        )
    with pytest.raises(DataError):
        table.write(pairs(spark, [(3, 3)]), check=reject_write)
    assert content(table) == [(1, 1)]


def test_low_cardinality_feature_is_stored_compactly(spark, tmp_path):
    features_df = spark.range(50_000, numPartitions=1).select(
        log1p(pmod(F.hash("id"), lit(900)) / 100).alias("log")
    )
    stored_df = Table(spark, tmp_path).write(features_df)
    (file,) = tmp_path.rglob("*.parquet")
    assert (
        pq.read_metadata(file).row_group(0).column(0).total_compressed_size
        < 1.5 * 50_000
    )
    assert stored_df.collect() == features_df.collect()


def test_reading_uncommitted_table_raises(spark, tmp_path):
    pairs(spark, [(1, 1)]).write.parquet(str(tmp_path / "data-00000001-stopped"))
    for read in (Table(spark, tmp_path).read, lambda: read_table(spark, str(tmp_path))):
        with pytest.raises(DataError):
            read()


def test_upserts_deletes_and_inserts_match_reference_dict(spark, tmp_path):
    table, expected, rng = (
        PartitionedTable(spark, tmp_path, ["key"], KEY_PARTITIONING),
        {},
        random.Random(1),
    )
    for step in range(8):
        keys = range(5000) if step == 0 else rng.sample(range(4996, 5006), 4)
        rows_by_key = {
            key: [(key, rng.randrange(10**9)) for _ in range(rng.randint(1, 2))]
            for key in keys[1:]
        }
        updates_df = pairs(
            spark, [row for key_rows in rows_by_key.values() for row in key_rows]
        )
        if step % 3 == 0:
            table.replace(updates_df)
            expected |= rows_by_key
        elif step % 3 == 1:
            table.replace(
                updates_df, create_single_partition_df(spark, zip(keys), "key bigint")
            )
            expected |= rows_by_key
            expected.pop(keys[0], None)
        else:
            table.add_new(updates_df)
            expected = rows_by_key | expected
        assert content(table) == sorted(
            row for key_rows in expected.values() for row in key_rows
        )
    lookup_keys_df = create_single_partition_df(
        spark, [(7,), (7,), (4000,), (9999,)], "key bigint"
    )
    assert sorted(table.lookup(lookup_keys_df).collect()) == sorted(
        expected[7] + expected[4000]
    )
    assert table.lookup(lookup_keys_df.filter("false")).isEmpty()


def test_lookup_of_recent_and_late_hours_prunes_partitions_in_between(spark, tmp_path):
    hours_df = make_hourly_series(spark, wp1=range(5000))
    table = PartitionedTable(spark, tmp_path, FARM_HOUR, partition_by_months())
    table.replace(hours_df)
    lookup_df = materialize(hours_df.filter("ws IN (1, 4998, 4999)"))
    assert sorted(
        row.ws for row in table.lookup(lookup_df.select(*FARM_HOUR)).collect()
    ) == [1, 4998, 4999]
    assert len(table.near(lookup_df).inputFiles()) == 2

    original_folders = table.data_folders()
    table.replace(lookup_df)
    assert (
        table.superseded_folders() == [original_folders[0], original_folders[-1]]
        and table.read().count() == 5000
    )
    assert "Join" not in physical_plan(table.read())


def test_discards_only_superseded_folders_from_current_run(spark, tmp_path):
    previous_run_table, table = (
        PartitionedTable(spark, tmp_path, ["key"], KEY_PARTITIONING) for _ in range(2)
    )
    previous_run_table.replace(pairs(spark, [(1, 0)]))
    table.replace(pairs(spark, [(1, 1), (1000, 1)]))
    for value in (2, 3, 4):
        table.replace(pairs(spark, [(1, value)]))
    table.discard_own_superseded(keep_versions=2)
    assert [Path(folder).parent.name[:13] for folder in table.superseded_folders()] == [
        "data-00000001",
        "data-00000004",
    ]
    assert content(table) == [(1, 4), (1000, 1)]


def test_split_and_write_populates_tables_in_single_pass(spark, tmp_path):
    pass_count = spark.sparkContext.accumulator(0)

    def count_passes(batches):
        pass_count.add(1)
        yield from batches

    df = spark.range(4, numPartitions=1).mapInArrow(count_passes, "id bigint")
    df = df.selectExpr("*", "if(id < 3, 'a', 'b') AS part")
    tables = {name: Table(spark, tmp_path / name) for name in "abc"}
    split_and_write(
        df, "part", {name: (table, ["id"]) for name, table in tables.items()}
    )
    assert pass_count.value == 1 and [content(table) for table in tables.values()] == [
        [(0,), (1,), (2,)],
        [(3,)],
        [],
    ]


def test_partitioned_table_rejects_schema_or_partitioning_mismatch(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, ["key"], KEY_PARTITIONING)
    table.replace(pairs(spark, [(1, 1)]))
    with pytest.raises(DataError, match="holds"):
        table.replace(pairs(spark, [(1, 1)]).withColumn("value", lit("one")))
    with pytest.raises(DataError, match="partitioned differently"):
        PartitionedTable(
            spark, tmp_path, ["key"], PartitionSpec("key", "key div 7")
        ).replace(pairs(spark, [(1, 1)]))


def test_version_log_returns_latest_record(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    assert log.last() is None
    for version in range(1, 20):
        assert log.append({"square": version**2}) == version
        assert log.last() == {"square": version**2, "version": version}


def test_read_table_validates_declared_schema(spark, tmp_path):
    path = str(tmp_path / "hours")
    make_hourly_series(spark, wp1=[1.0]).withColumn(
        "wp", lit(float("nan"))
    ).write.parquet(path)
    assert read_table(spark, path, schemas.LABELLED_HOURS).first().wp is None
    with pytest.raises(DataError, match="hors should be int but is absent"):
        read_table(spark, path, schemas.HOURS)


def test_farm_files_round_trip_preserves_all_lines(spark, odd_folder, tmp_path):
    raw = DataFolder(spark, odd_folder)
    folder = str(tmp_path / "lines")
    write_farm_files(spark.read.parquet(raw.path("wind_forecasts")), folder)
    assert_same_rows(read_farm_files(spark, folder), raw.forecast_lines())
    header = (
        next(Path(folder).glob("site_id=1/windfarm=wp1/*.csv"))
        .read_text()
        .splitlines()[0]
    )
    assert header == "line_id,issue_date,hors,u,v,ws,wd,received_at"


def test_intermediate_results_use_checkpoint_dir_and_are_cleaned_up(spark, tmp_path):
    with override_spark_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with override_spark_conf(spark, {"spark.checkpoint.dir": tmp_path}):
            with materialized(spark.range(3)) as materialized_df:
                assert materialized_df.count() == 3 and any(tmp_path.rglob("*.parquet"))
            assert not any(tmp_path.iterdir())
            assert Path(create_scratch_folder(spark, "test")).parent == tmp_path
    with cached(spark.range(3)) as cached_df:
        assert cached_df.storageLevel.useDisk
    assert not cached_df.storageLevel.useDisk
