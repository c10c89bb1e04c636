"""Upload validation, and streaming queries that process all available input and then stop."""

from pyspark.sql import DataFrame, SparkSession

from gustline.features import Difference, FeatureSpec, Lags, Rolling
from gustline.features.standard import HOURS_PER_DAY, HOURS_PER_WEEK
from gustline.plans import modelling
from gustline.queries import inputs
from gustline.queries.models import PLAIN_RIDGE, train_and_save
from gustline.settings import Settings
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import create_scratch_folder
from gustline.streaming.features import SeriesFeatures
from gustline.streaming.forecasts import FreshestForecasts, LivePredictions, MergedData
from gustline.streaming.uploads import BacktestUploads, DailyUploadErrors, ScoreUploads

SPEED_FEATURES = FeatureSpec(
    (
        Lags("ws", (3, HOURS_PER_DAY)),
        Difference("ws", 2, 3),
        Rolling("ws", "med", HOURS_PER_DAY),
        Rolling("ws", "std", HOURS_PER_WEEK),
    ),
    drop=("hors", "u", "v", "wd", "wp"),
)


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the standard model can score each uploaded file, and report the rejection reason if not."""
    uploads_df = DataFolder(spark, folder).uploads()
    return modelling.validate_uploads(
        spark, uploads_df, create_scratch_folder(spark, "uploads")
    )["verdicts"]


def stream_score_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of each valid upload with the saved model."""
    model_dir = _train_and_get_model_path(inputs.train(spark, folder), Settings())
    return ScoreUploads(
        spark, folder, model_dir, create_scratch_folder(spark, "stream")
    ).run()


def stream_test_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted power for labeled uploads, along with each upload's error."""
    model_dir = _train_and_get_model_path(inputs.train(spark, folder), Settings())
    return BacktestUploads(
        spark, folder, model_dir, create_scratch_folder(spark, "stream")
    ).run()


def stream_upload_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the baseline ridge model's error metrics on labeled uploads, per site and day."""
    model_dir = _train_and_get_model_path(inputs.train(spark, folder), PLAIN_RIDGE)
    return DailyUploadErrors(
        spark, folder, model_dir, create_scratch_folder(spark, "stream")
    ).run()


def stream_freshest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest forecast per farm and hour as revisions arrive."""
    return FreshestForecasts(
        spark, folder, create_scratch_folder(spark, "stream")
    ).run()


def stream_merge_data(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the merged table as forecasts and meter readings arrive in any order."""
    return MergedData(spark, folder, create_scratch_folder(spark, "stream")).run()


def stream_series_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lag, difference and rolling wind speed features, updating them for late-arriving data."""
    return SeriesFeatures(
        spark,
        folder,
        create_scratch_folder(spark, "stream"),
        Settings(features=SPEED_FEATURES),
    ).run()


def stream_forecasts_to_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Update the live sites' predictions as raw data arrives, using a pretrained baseline ridge model."""
    model_dir = _train_and_get_model_path(
        inputs.build_live_train_table(spark, folder), PLAIN_RIDGE
    )
    return LivePredictions(
        spark, folder, model_dir, create_scratch_folder(spark, "stream")
    ).run()


def _train_and_get_model_path(train_df: DataFrame, settings: Settings) -> str:
    return train_and_save(train_df.sparkSession, train_df, settings)[0]
