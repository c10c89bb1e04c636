"""Tests for operators that handle data skew from long series, hot keys and heavily duplicated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, sequence, spark_partition_id

from gustline.names import FARM
from gustline.operators.forecasts import get_latest_forecasts
from gustline.operators.panel import Panel
from gustline.operators.quantiles import (
    compute_order_statistics,
    compute_quantiles,
    with_quantile_bins,
)
from gustline.operators.reduction import reduce_forecasts
from gustline.operators.skew import join_groups
from gustline.queries import inputs, profiling
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    make_hourly_series,
    physical_plan,
    override_spark_conf,
)

# Without these settings, Spark would coalesce a small table into one partition or broadcast it.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {
        "even": rng.uniform(-3, 3, 700),
        "tied": rng.integers(0, 4, 500).astype(float),
        "lopsided": np.concatenate(
            [rng.normal(0, 1e-9, 300), 10.0 ** np.arange(0, 40, 8), np.zeros(200)]
        ),
        "constant": np.full(150, 2.5),
        "single": np.array([-1.0]),
    }


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_multi_pass_search_finds_exact_order_statistics(spark, groups):
    def get_ranks(count):
        return [lit(0), floor(count / 3), floor(count / 2), count - 1]

    actual = compute_order_statistics(
        make_hourly_series(spark, "value", **groups), FARM, get_ranks, cells=64
    ).collect()
    assert len(actual) == len(groups)
    for row in actual:
        sorted_values, count = np.sort(groups[row.windfarm]), row.n_values
        assert row.picked == sorted_values[[0, count // 3, count // 2, -1]].tolist()


@pytest.mark.usefixtures("either_plan")
def test_order_statistics_join_does_not_fan_out_with_many_ranks(
    spark, groups, monkeypatch
):
    df = make_hourly_series(spark, "value", even=groups["even"])
    row_counts = []

    def counting_join(*args):
        joined = join_groups(*args)
        row_counts.append(joined.count())
        return joined

    monkeypatch.setattr("gustline.operators.quantiles.join_groups", counting_join)
    ranks = range(0, 700, 19)
    (actual,) = compute_order_statistics(
        df, FARM, lambda _: [lit(rank) for rank in ranks], cells=64
    ).collect()
    assert actual.picked == np.sort(groups["even"])[ranks].tolist()
    assert len(row_counts) > 1 and set(row_counts) == {700}


def test_quantiles_are_interpolated_linearly(spark, groups):
    probabilities = [0.0, 0.05, 0.5, 0.95, 1.0]
    panel = Panel.measured(make_hourly_series(spark, absent=[None] * 3, **groups))
    actual = {
        row.windfarm: row.quantiles
        for row in compute_quantiles(panel, {"ws": col("ws")}, probabilities).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-12
        )


@pytest.mark.usefixtures("either_plan")
def test_tied_values_share_a_quantile_bin(spark, groups):
    binned = with_quantile_bins(
        Panel.measured(make_hourly_series(spark, "value", **groups)), 10, "bin"
    )
    for _, rows in binned.rows.toArrow().to_pandas().groupby("windfarm"):
        assert (rows.bin == 10 * (rows.value.rank(method="min") - 1) // len(rows)).all()


@pytest.mark.usefixtures("spread_out")
def test_long_series_row_numbering_is_distributed_across_partitions(spark):
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        numbered = (
            Panel.measured(make_hourly_series(spark, wp1=np.arange(200_000.0)))
            .with_positions("position")
            .rows
        )
        matching_df = numbered.where("position = ws")
        assert matching_df.count() == 200_000
        assert largest_partition_fraction(matching_df) < 0.2


@pytest.mark.usefixtures("spread_out")
def test_duplicates_do_not_count_towards_series_length(spark):
    df = (
        make_hourly_series(spark, wp1=[1.0, 2.0])
        .withColumn("copy", explode(sequence(lit(1), lit(500))))
        .drop("copy")
    )
    panel = Panel.distinct(df)
    assert panel.long is None and panel.short.count() == 2


@pytest.mark.usefixtures("spread_out")
def test_only_long_series_use_alternate_plan(spark):
    df = make_hourly_series(
        spark, long=np.zeros(101), short=np.zeros(100), tiny=np.zeros(3)
    )
    panel = Panel.distinct(df.union(df))
    assert sorted(panel.short.groupBy("windfarm").count().collect()) == [
        ("short", 100),
        ("tiny", 3),
    ]
    assert panel.long.groupBy("windfarm").count().collect() == [("long", 101)]


def test_predictive_power_by_farm_shuffles_once(spark, odd_folder):
    assert (
        physical_plan(profiling.predictive_power_by_farm(spark, odd_folder)).count(
            "Exchange"
        )
        == 1
    )


def test_small_group_aggregates_are_broadcast(spark, groups):
    df = make_hourly_series(spark, **groups)
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        assert "SortMergeJoin" not in physical_plan(
            join_groups(df, df.groupBy(*FARM).count(), FARM, "count")
        )


@pytest.mark.usefixtures("spread_out")
def test_hot_key_is_salted_above_broadcast_threshold(spark):
    df = make_hourly_series(
        spark, hot=np.zeros(6000), cold=np.zeros(50), unknown=np.zeros(7)
    )
    group_sizes = checkpoint(
        df.where("windfarm <> 'unknown'").groupBy(*FARM).agg(F.count("*").alias("size"))
    )
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        joined = checkpoint(join_groups(df, group_sizes, FARM, "size"))
        assert largest_partition_fraction(joined) < 0.3
    actual = {
        tuple(row) for row in joined.groupBy("windfarm", "size").count().collect()
    }
    assert actual == {("hot", 6000, 6000), ("cold", 50, 50), ("unknown", None, 7)}


def test_forecast_deduplication_power_join_and_reduction_share_one_shuffle(
    spark, odd_folder
):
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        plan = physical_plan(reduce_forecasts(inputs.merged(spark, odd_folder)))
    assert plan.count("Exchange ") == plan.count("FileScan ") == 2


def test_heavily_revised_forecast_is_deduplicated_before_shuffle(spark, odd_folder):
    lines = DataFolder(spark, odd_folder).forecast_lines()
    revisions = lines.where("line_id = 1").withColumn(
        "line_id", explode(sequence(lit(-1), lit(-20_000)))
    )
    with override_spark_conf(spark, CLUSTER_LIKE_CONF):
        latest = get_latest_forecasts(lines.union(revisions))
        assert (
            "WindowGroupLimit"
            in physical_plan(latest).split("Exchange hashpartitioning")[-1]
        )
        assert_same_rows(latest, inputs.forecasts(spark, odd_folder))


def test_period_and_lead_time_filters_are_pushed_down(spark, odd_folder):
    with override_spark_conf(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = physical_plan(inputs.merged(spark, odd_folder))
    for filter_args in (
        "(issue_date,2009063013)",
        "(issue_date,2012062500)",
        "(hors,48)",
        "(valid_date,2009070213)",
    ):
        assert f"OrEqual{filter_args}" in plan
