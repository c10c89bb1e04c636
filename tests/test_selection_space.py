"""Tests for disk usage and temporary file cleanup during feature selection."""

import time
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sin, when

from gustline.models import extra_trees
from gustline.models.extra_trees import compute_split_gains
from gustline.models.sampling import ticket
from gustline.models.settings import ModelSettings
from gustline.models.training_set import training_set
from gustline.operators.batches import PACKED, pack_columns
from gustline.operators.selection import Selection
from gustline.sources.scratch import materialize, releasing_shuffles
from tests.support import (
    assert_same_rows,
    make_hourly_series,
    physical_plan,
    get_shuffle_write_bytes,
)

# Use small trees so that a few thousand rows form six pools, which two cores process in three waves.
SMALL_TREE_SETTINGS = ModelSettings(
    inputs=Selection(), min_leaf_rows=5, rows_per_tree=20, trees_per_row=1
)


@pytest.fixture(scope="module")
def train(spark):
    speeds = make_hourly_series(
        spark,
        wp1=np.random.default_rng(0).uniform(
            0, 12, 6 * 32 * SMALL_TREE_SETTINGS.rows_per_tree
        ),
    )
    return materialize(
        speeds.withColumns({"gust": sin(col("ws") * 100), "wp": col("ws") / 12})
    )


@pytest.fixture
def waves(monkeypatch):
    """Record the shuffle bytes that feature selection writes in each wave, i.e. between shuffle file cleanups."""
    bytes_per_wave = []

    @contextmanager
    def track_shuffle_bytes(spark):
        before = get_shuffle_write_bytes(spark)
        with releasing_shuffles(spark):
            yield
        bytes_per_wave.append(get_shuffle_write_bytes(spark) - before)

    monkeypatch.setattr(extra_trees, "releasing_shuffles", track_shuffle_bytes)
    return bytes_per_wave


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def stored_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def test_shuffle_files_are_deleted_after_fitting_trees(spark):
    train = make_hourly_series(
        spark, wp1=[hour % 17 for hour in range(500)]
    ).withColumn("wp", col("ws") / 20)
    settings = ModelSettings(inputs=Selection())
    with training_set(train, settings) as data:
        before = list_shuffle_files(spark)
        assert compute_split_gains(data, [lit(True)], settings).any()
        deadline = time.monotonic() + 10
        while list_shuffle_files(spark) - before and time.monotonic() < deadline:
            time.sleep(0.05)
        assert not list_shuffle_files(spark) - before


def test_waves_limit_peak_disk_usage_without_changing_gains(train, waves, monkeypatch):
    with training_set(train, SMALL_TREE_SETTINGS) as data:
        gains = compute_split_gains(data, [lit(True)], SMALL_TREE_SETTINGS)
        assert gains.any() and max(waves) < 0.4 * sum(waves)
        monkeypatch.setattr(extra_trees, "_MAX_WAVES", 1)
        assert (
            compute_split_gains(data, [lit(True)], SMALL_TREE_SETTINGS) == gains
        ).all()
    assert len(waves) == 3 + 1


def test_training_set_is_materialized_without_caching_and_deleted_on_exit(spark, train):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    before = set(get_persistent_rdds())
    with training_set(train.repartition(3), SMALL_TREE_SETTINGS) as data:
        assert data.n_rows == train.count() and set(get_persistent_rdds()) <= before
        assert "Exchange" not in physical_plan(data.rows)
        files = [Path(urlparse(file).path) for file in data.rows.inputFiles()]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_additional_subsets_do_not_increase_shuffle_size(train, waves):
    subsets = [ticket(0, f"half {i}") % 2 == 0 for i in range(31)]
    settings = ModelSettings(inputs=Selection(), trees_per_row=1)
    with training_set(train, settings) as data:
        single, batched = (
            compute_split_gains(data, filters, settings)
            for filters in (subsets[-1:], subsets)
        )
    assert (
        single.any()
        and (batched[-1] == single[0]).all()
        and (batched[0] != single[0]).any()
    )
    assert waves[0] == waves[1]


def test_multiple_subsets_use_smaller_waves_without_changing_gains(train, waves):
    ten_pools = replace(SMALL_TREE_SETTINGS, min_leaf_rows=3, rows_per_tree=12)
    with training_set(train, ten_pools) as data:
        gains = compute_split_gains(
            data, [lit(True), ticket(0, "half") % 2 == 0], ten_pools
        )
        assert max(waves) < 0.25 * sum(waves)
        assert (
            gains.any(axis=1).all()
            and (gains[:1] == compute_split_gains(data, [lit(True)], ten_pools)).all()
        )


def test_excluded_rows_are_stored_without_features(train):
    wide = train.withColumns({f"noise_{i}": sin(col("ws") * i) for i in range(1, 21)})
    with_nulls = wide.withColumn("gust", when(F.hour("valid_at") < 6, col("gust")))
    with training_set(wide, SMALL_TREE_SETTINGS) as full, training_set(
        with_nulls, SMALL_TREE_SETTINGS
    ) as filtered:
        assert (
            filtered.left_out.count()
            == 3 * filtered.n_rows
            == full.n_rows - filtered.n_rows
        )
        assert stored_bytes(filtered.rows) < 0.4 * stored_bytes(full.rows)


def test_training_set_storage_is_lossless_and_smaller_than_default(train):
    window = Window.partitionBy("windfarm").orderBy("valid_at")
    lagged = train.withColumns(
        {f"gust_l{lag}": F.lag("gust", lag).over(window) for lag in (3, 6, 9)}
    ).dropna()
    with training_set(lagged, SMALL_TREE_SETTINGS) as data:
        baseline = materialize(
            lagged.select("valid_at", "wp", pack_columns(data.design.numeric))
        )
        assert_same_rows(
            data.rows.select("valid_at", "wp", PACKED), baseline, tolerance=0
        )
        assert stored_bytes(data.rows) < 0.95 * stored_bytes(baseline)
