"""Tests that the number of export tasks scales with the row count."""

from datetime import datetime

from pyspark.sql.functions import input_file_name

from gustline.names import METERED_FARMS
from gustline.operators.skew import GROUP_ROWS_SETTING
from gustline.plans.preparation import export_power_history
from gustline.sources import schemas
from tests.support import make_hourly_series, override_spark_conf


def test_large_history_export_uses_more_tasks_than_session_shuffle_partitions(
    spark, tmp_path
):
    hourly_df = make_hourly_series(spark, "wp", wp1=[None, *[0.5] * 999])
    first_hour = {
        "site_id": 1,
        "valid_at": datetime(2011, 1, 1),
        **dict.fromkeys(METERED_FARMS, 0.25),
    }
    prior_predictions_df = spark.createDataFrame([first_hour], schemas.WIDE_PREDICTIONS)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with override_spark_conf(
        spark,
        {
            GROUP_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        history_df = export_power_history(
            spark, hourly_df, prior_predictions_df, str(tmp_path)
        )["history"]
    rows_per_file = [
        n_rows for _, n_rows in history_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 1000 and max(rows_per_file) < 200
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
