"""Tests for joining forecasts with power readings, range-partitioned by time."""

from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gustline.operators.forecasts import get_latest_readings, with_power
from gustline.queries import inputs
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import materialize
from tests.support import assert_same_rows, physical_plan, override_spark_conf


def test_power_join_range_partitions_by_time_in_one_shuffle(spark, odd_folder):
    forecasts = materialize(inputs.forecasts(spark, odd_folder))
    readings = materialize(
        get_latest_readings(DataFolder(spark, odd_folder).meter_lines())
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        merged = with_power(forecasts, readings, by_time=True)
        assert physical_plan(merged).count("Exchange") == 1
        assert_same_rows(merged, with_power(forecasts, readings), tolerance=0)
        bounds = sorted(
            merged.groupBy(spark_partition_id())
            .agg(F.min("valid_at"), F.max("valid_at"))
            .collect()
        )
    assert len(bounds) > 1 and all(
        earlier[2] <= later[1] for earlier, later in pairwise(bounds)
    )
