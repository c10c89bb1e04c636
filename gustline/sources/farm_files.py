"""Read and write forecast rows as CSV files partitioned by site and farm: `site_id=7/windfarm=wp3/*.csv`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import url_decode, url_encode

from gustline.names import FARM, FARM_NAME
from gustline.sources.formats import load, save
from gustline.sources.readers import nan_to_null
from gustline.sources.schemas import FORECAST_LINES


def write_farm_files(forecasts_df: DataFrame, path: str) -> None:
    """Write all rows to a new directory. Site and URL-encoded farm name appear only in the partition path.

    The rebalance hint produces a single file for most farms and splits skewed farms across multiple files.
    """
    encoded_df = forecasts_df.withColumn(FARM_NAME, url_encode(FARM_NAME))
    save(encoded_df.hint("rebalance", *FARM), path, "csv", partition_by=FARM)


def read_farm_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files with the declared schema, taking site and farm from the path. Empty and NaN values become null."""
    forecasts_df = load(spark, [path], FORECAST_LINES, "csv")
    return nan_to_null(forecasts_df.withColumn(FARM_NAME, url_decode(FARM_NAME)))
