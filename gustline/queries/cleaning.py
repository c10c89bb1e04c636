"""Queries that clip outliers in the hourly archive, impute missing power and select complete rows."""

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.times import MODELLED_PERIOD
from gustline.names import FARM_HOUR, POWER
from gustline.operators import attach, selection
from gustline.operators.clipping import ClipSettings, clip, estimate_bounds
from gustline.operators.forecasts import get_requested_hours
from gustline.plans import preparation
from gustline.queries import inputs
from gustline.settings import AttachSettings, Settings
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import create_scratch_folder


def clip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clip u, v and ws to each farm's 5% and 95% quantiles."""
    hours_df = DataFolder(spark, folder).farm_hours()
    return preparation.clip_outliers(
        spark, hours_df, create_scratch_folder(spark, "clipped")
    )["clipped"]


def clip_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Clip u, v and ws to 1.5 interquartile ranges beyond each farm's quartiles."""
    return clip(inputs.series(spark, folder), ClipSettings(method="iqr")).rows


def clip_fitted_on_known(spark: SparkSession, folder: str) -> DataFrame:
    """Clip to quantiles fitted on metered hours only, so that unmetered hours cannot leak into training."""
    return clip(inputs.series(spark, folder), ClipSettings(fit_on="known")).rows


def approx_clip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each farm's approximate clip bounds and the number of values outside them."""
    return estimate_bounds(inputs.series(spark, folder, "u", "v", "ws"))


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly power, filling unmetered hours with prior predictions."""
    data_folder = DataFolder(spark, folder)
    settings = Settings(attach=AttachSettings(data_folder.path("prior_predictions")))
    hours_df = data_folder.farm_hours().select(*FARM_HOUR, POWER)
    return preparation.attach_predictions(
        spark, hours_df, create_scratch_folder(spark, "attached"), settings
    )["attached"]


def attach_on_listed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly power, filling with prior predictions only for the hours each site requested."""
    data_folder = DataFolder(spark, folder)
    requested_hours_df = get_requested_hours(data_folder.test_hours())
    filled_df = attach.attach_predictions(
        inputs.hours(spark, folder), data_folder.prior_predictions(), requested_hours_df
    )
    return filled_df.select(*FARM_HOUR, "listed", POWER, attach.FILLED_POWER)


def complete_numeric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows in the modelled period with non-null speed, direction and power, adding a numeric farm ID."""
    criteria = selection.Selection(exclude=("hors", "u", "v"), period=MODELLED_PERIOD)
    return selection.complete_numeric_rows(inputs.hours(spark, folder), criteria)
