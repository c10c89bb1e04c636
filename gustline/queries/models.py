"""Queries for training, validating and applying the power model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gustline.functions.times import BLIND_PERIOD
from gustline.models import validation
from gustline.models.encoding import Encoding
from gustline.models.fitting import fit_all_rows, build_feature_selection_table
from gustline.models.power_model import PowerModel
from gustline.models.repredict import predict_iteratively
from gustline.models.sampling import assign_splits
from gustline.models.settings import LogSpace, ModelSettings, TuningSettings
from gustline.models.store import ModelStore
from gustline.models.training_set import training_set
from gustline.names import FARM_HOUR, FARM_NAME, MEASURES, POWER, SPEED
from gustline.operators.clipping import clip
from gustline.operators.panel import deduplicate_hours
from gustline.operators.reduction import ORDER, ReductionSettings
from gustline.operators.selection import select_predict_rows, select_train_rows
from gustline.plans import chain, modelling, reports, stages
from gustline.plans.result import JobResult
from gustline.profiling.summaries import prediction_errors
from gustline.queries import inputs
from gustline.settings import Settings
from gustline.sources.files import join_path
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import cached, materialize, create_scratch_folder

# Baseline ridge model: uses all features, with feature selection disabled.
PLAIN_RIDGE = Settings(model=ModelSettings(select=False))


def train_and_save(
    spark: SparkSession,
    train_df: DataFrame,
    settings: Settings = Settings(),
    is_stored: bool = False,
) -> tuple[str, JobResult]:
    """Run the training job and return the saved model's directory and the job result."""
    model_dir = create_scratch_folder(spark, "models")
    report_dir = create_scratch_folder(spark, "report")
    return model_dir, modelling.train_model(
        spark, train_df, model_dir, report_dir, settings, is_stored=is_stored
    )


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the model and return each feature's importance and, if selected, its coefficient."""
    return _get_coefficient_report(_run_training(spark, folder, Settings())).withColumn(
        "train_mae", F.round("train_mae", 2)
    )


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients of the ridge model fitted on all features."""
    return _get_coefficient_report(_run_training(spark, folder, PLAIN_RIDGE)).drop(
        "importance", "kept"
    )


def tune_and_train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tune with nested cross-validation, train and save the selected model, and return each outer split's best candidate."""
    return _run_training(spark, folder, Settings(tuning=TuningSettings(enabled=True)))[
        "cross_validation"
    ]


def predict_power(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a model, then score every row of the predict table built from the archived hourly data."""
    with cached(inputs.features(spark, folder)) as features_df:
        model_dir, _ = train_and_save(
            spark, select_train_rows(features_df), is_stored=True
        )
        result = modelling.predict_power(
            spark,
            select_predict_rows(features_df),
            model_dir,
            create_scratch_folder(spark, "predictions"),
        )
    return result["predictions"].drop(SPEED)


def raw_to_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model on the live sites' raw data and predict power for their unmetered hours."""
    output_dir = create_scratch_folder(spark, "run")
    predictions_df = stages.raw_to_predictions(spark, folder, output_dir)["predictions"]
    n_train = (
        ModelStore(spark, join_path(output_dir, "models"))
        .load(ModelSettings.name)
        .facts["n_rows"]
    )
    return predictions_df.select(
        *FARM_HOUR, SPEED, lit(n_train).cast("bigint").alias("n_train"), "scored", POWER
    )


def export_predictions_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Return baseline ridge predictions for the archived sites' requested hours, pivoted to one column per farm."""
    data_folder = DataFolder(spark, folder)
    output_dir = create_scratch_folder(spark, "export")
    with cached(inputs.features(spark, folder)) as features_df:
        predictions_df = modelling.score_hours(
            select_predict_rows(features_df),
            _fit_baseline_ridge(select_train_rows(features_df)),
        )
        return modelling.export_predictions(
            spark,
            predictions_df,
            data_folder.test_hours(),
            output_dir,
            data_folder.farm_hours(),
        )["wide"]


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Report which features are selected by tree importance at each of five thresholds."""
    with training_set(inputs.train(spark, folder)) as dataset:
        return build_feature_selection_table(dataset, percents=(20, 60, 80, 100, 110))


def encode_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize measures and one-hot encode farm names for all hours, fitting the encoding on metered hours only."""
    hourly_df = materialize(
        inputs.hours(spark, folder).select(*FARM_HOUR, *MEASURES, POWER)
    )
    encoding = Encoding.fit(hourly_df.dropna(subset=[POWER]), MEASURES, [FARM_NAME])
    return encoding.apply(hourly_df).drop(*MEASURES, POWER)


def ridge_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one ridge model per site and return the coefficients."""
    output_dir = create_scratch_folder(spark, "site-models")
    return modelling.train_site_models(spark, inputs.train(spark, folder), output_dir)[
        "coefficients"
    ]


def predict_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one ridge model per site, then score each row of the archived predict table with its site's model."""
    output_dirs = create_scratch_folder(spark, "site-models"), create_scratch_folder(
        spark, "predictions"
    )
    with cached(inputs.features(spark, folder)) as features_df:
        site_models = modelling.train_site_models(
            spark, select_train_rows(features_df), output_dirs[0], is_stored=True
        )["models"]
        return modelling.predict_per_site(
            spark, select_predict_rows(features_df), site_models, output_dirs[1]
        )["predictions"]


def ridge_alpha_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics for 25 ridge alphas, training on the fully metered years and testing on later years."""
    with training_set(inputs.train(spark, folder)) as dataset:
        return validation.penalty_path(
            dataset, ModelSettings(), LogSpace(-3, 3, 25), test_from=BLIND_PERIOD.first
        )


def shuffle_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Generate five reproducible shuffle splits of the metered hours, each holding out exactly 10% (rounded up)."""
    metered_df = (
        DataFolder(spark, folder).farm_hours().dropna(subset=[POWER]).select(*FARM_HOUR)
    )
    return assign_splits(materialize(deduplicate_hours(metered_df)))


def cross_validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validate over five shuffle splits, using weak regularization and a low feature selection threshold."""
    with training_set(inputs.train(spark, folder)) as dataset:
        return validation.cross_validate(dataset, ModelSettings(alpha=0.01, factor=0.2))


def backtest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest eight candidates per quarter on an expanding window, reporting their errors and the best candidate."""
    backtest_df = modelling.backtest_model(
        spark, inputs.train(spark, folder), create_scratch_folder(spark, "report")
    )["backtest"]
    renamed_df = backtest_df.withColumnsRenamed(
        {"min_leaf_rows": "min_leaf", "fit_intercept": "with_intercept"}
    )
    return renamed_df.withColumn("min_leaf", col("min_leaf").cast("int"))


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's train and test errors at five training set sizes."""
    output_dir = create_scratch_folder(spark, "curve")
    return modelling.compute_learning_curve(
        spark, inputs.train(spark, folder), output_dir
    )["learning_curve"]


def leave_one_farm_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baseline ridge model's leave-one-group-out errors, grouped by farm name."""
    with training_set(inputs.train(spark, folder)) as dataset:
        return validation.leave_one_out(dataset, ModelSettings())


def errors_by_forecast_order(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the baseline ridge model on each hour's fourth forecast and evaluate it on all four forecast orders.

    Only the oldest forecast is available late in a forecast gap, so this shows how much accuracy degrades there.
    """
    with cached(
        chain.build_features_by_order(inputs.merged(spark, folder))
    ) as features_df:
        model = _fit_baseline_ridge(
            features_df.filter(col(ORDER) == ReductionSettings.order).drop(ORDER)
        )
        predictions_df = features_df.withColumn("prediction", model.prediction())
        return materialize(prediction_errors(predictions_df, "prediction", [ORDER]))


def forest_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return random forest predictions for the training rows and a 25% holdout set."""
    return reports.evaluate_forest_baseline(
        spark, inputs.train(spark, folder), create_scratch_folder(spark, "forest")
    )["predictions"]


def feature_importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all features by random forest permutation importance on the holdout set."""
    return reports.importance_report(
        spark, inputs.train(spark, folder), create_scratch_folder(spark, "report")
    )["importance"]


def repredict_with_attached(spark: SparkSession, folder: str) -> DataFrame:
    """Predict unmetered hours in three iterations, each using the previous predictions as lagged power."""
    return predict_iteratively(
        clip(inputs.series(spark, folder, SPEED, POWER)),
        DataFolder(spark, folder).prior_predictions(),
    )


def _fit_baseline_ridge(cached_train_df: DataFrame) -> PowerModel:
    with training_set(cached_train_df, is_stored=True) as dataset:
        return fit_all_rows(dataset, PLAIN_RIDGE.model).model(PLAIN_RIDGE.model)


def _run_training(spark: SparkSession, folder: str, settings: Settings) -> JobResult:
    return train_and_save(spark, inputs.train(spark, folder), settings)[1]


def _get_coefficient_report(training_result: JobResult) -> DataFrame:
    n_rows, train_mae = (
        lit(training_result.facts[name]) for name in ("n_rows", "train_mae")
    )
    return training_result["coefficients"].withColumns(
        {"n_rows": n_rows.cast("bigint"), "train_mae": train_mae}
    )
