"""Jobs that train, save and apply the power model."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from gustline.models import per_site, validation
from gustline.models.backtest import backtest
from gustline.models.fitting import (
    build_coefficient_table,
    fit_all_rows,
    mean_absolute_error,
)
from gustline.models.power_model import PowerModel
from gustline.models.settings import STANDARD_INPUTS
from gustline.models.store import ModelStore
from gustline.models.training_set import training_set
from gustline.names import (
    FARM_HOUR,
    FARM_NAME,
    METERED_FARMS,
    POWER,
    SITE,
    SITE_HOUR,
    SPEED,
    TIME,
)
from gustline.operators.forecasts import pivot_farms, get_requested_hours
from gustline.operators.uploads import (
    LINE,
    UPLOAD,
    UploadSchema,
    get_accepted_lines,
    inspect_uploads,
    filter_rejected_uploads,
    verdicts,
)
from gustline.plans.result import JobResult
from gustline.profiling.summaries import time_span
from gustline.session import run_concurrently
from gustline.settings import Settings, serialize_settings
from gustline.sources import schemas
from gustline.sources.files import join_path, write_json
from gustline.sources.formats import create_single_partition_df
from gustline.sources.readers import Source, read_table
from gustline.sources.scratch import materialized
from gustline.sources.table import Table
from gustline.sources.text_files import FILE_ID, PATH, read_text_files

_SETTING_TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}


def train_model(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    report_folder: str,
    settings: Settings = Settings(),
    *,
    is_stored: bool = False,
) -> JobResult:
    """Fit the model on a training table and save it as a new version.

    Hyperparameter tuning and the learning curve run only if enabled in the settings. Writes the
    `coefficients`, `cross_validation` and `learning_curve` tables and `metrics.json` to the report folder.
    Set `is_stored` if the source is already in Parquet or cached, to avoid materializing it again.
    """
    train_df = read_table(spark, source, schemas.LABELLED_HOURS)
    model_settings = settings.model
    metrics = {}
    reports = {}
    with training_set(train_df, model_settings, is_stored=is_stored) as data:
        if settings.tuning.enabled:
            tuning = validation.tune(data, model_settings, settings.tuning)
            model_settings = replace(
                model_settings, alpha=tuning.chosen.alpha, factor=tuning.chosen.factor
            )
            model = tuning.fit.model(model_settings)
            metrics["test"], reports["cross_validation"] = (
                tuning.chosen.metrics,
                tuning.table(spark),
            )
        else:
            model = fit_all_rows(data, model_settings).model(model_settings)
        if settings.learning_curve.enabled:
            reports["learning_curve"] = validation.learning_curve(
                data, model_settings, settings.learning_curve
            )
        train_mae, n_excluded = run_concurrently(
            spark, lambda: mean_absolute_error(data, model), data.left_out.count
        )

    reports["coefficients"] = build_coefficient_table(spark, model)
    tables = {
        name: Table(spark, join_path(report_folder, name)).write(df)
        for name, df in reports.items()
    }
    metrics = {"train": {"MAE": round(train_mae, 2)}, **metrics}
    write_json(spark, join_path(report_folder, "metrics.json"), metrics)

    stats = {
        "n_rows": data.n_rows,
        "n_rows_left_out": n_excluded,
        "train_mae": train_mae,
    }
    input_schema = {
        name: dtype
        for name, dtype in train_df.dtypes
        if name in (*data.design.numeric, *data.design.categorical)
    }
    metadata = {
        **stats,
        "metrics": metrics,
        "settings": serialize_settings(model_settings),
        "input_schema": input_schema,
    }
    version = ModelStore(spark, model_folder).save(model_settings.name, model, metadata)
    return JobResult(
        "train", tables, {"model": f"{model_settings.name}@{version}", **stats}
    )


def compute_learning_curve(
    spark: SparkSession, source: Source, output: str, settings: Settings = Settings()
) -> JobResult:
    """Write the model's errors by training set size, without saving a model."""
    with training_set(
        read_table(spark, source, schemas.LABELLED_HOURS), settings.model
    ) as data:
        curve_df = validation.learning_curve(
            data, settings.model, settings.learning_curve
        )
    return JobResult(
        "learning curve", {"learning_curve": Table(spark, output).write(curve_df)}
    )


def backtest_model(
    spark: SparkSession,
    source: Source,
    report_folder: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Backtest each candidate quarter by quarter and write its train and test errors to the `backtest` table.

    The table has one column per parameter in the grid; lists and nested settings are serialized as JSON.
    """
    candidates = settings.backtest.candidates(settings.model)
    param_names = list(settings.backtest.grid)
    trials = backtest(
        read_table(spark, source, schemas.LABELLED_HOURS),
        candidates,
        settings.backtest.decide_by,
    )

    def serialize_param(value: object) -> object:
        return (
            value
            if type(value) in _SETTING_TYPES
            else json.dumps(serialize_settings(value))
        )

    param_values = [
        [serialize_param(getattr(candidate, name)) for name in param_names]
        for candidate in candidates
    ]
    ddl_fields = [
        "quarter_start date",
        *(
            f"`{name}` {_SETTING_TYPES[type(value)]}"
            for name, value in zip(param_names, param_values[0], strict=True)
        ),
        "n_train bigint, n_test bigint, kept_inputs array<string>, train_mae double, train_mse double",
        "test_mae double, test_mse double, baseline_mae double, chosen boolean",
    ]
    trials_df = create_single_partition_df(
        spark,
        [(start, *param_values[index], *rest) for start, index, *rest in trials],
        ", ".join(ddl_fields),
    )
    return JobResult(
        "backtest",
        {
            "backtest": Table(spark, join_path(report_folder, "backtest")).write(
                trials_df
            )
        },
    )


def promote_model(
    spark: SparkSession, model_folder: str, model: str, stage: str
) -> JobResult:
    """Promote a saved model version (e.g. power@3) to a stage (e.g. staging)."""
    store = ModelStore(spark, model_folder)
    saved_model = store.load(model)
    store.promote(saved_model.name, saved_model.version, stage)
    return JobResult(
        "promote",
        {},
        {"model": f"{saved_model.name}@{stage}", "model_version": saved_model.version},
    )


def score_hours(features_df: DataFrame, model: PowerModel) -> DataFrame:
    """Return each row's farm, hour, speed and predicted power, flagging the rows that have all model inputs."""
    model.design.check_columns(features_df)
    speed_cols = [SPEED] if SPEED in features_df.columns else []
    return features_df.select(
        *FARM_HOUR,
        *speed_cols,
        model.can_score().alias("scored"),
        model.prediction().alias(POWER),
    )


def predict_power(
    spark: SparkSession,
    source: Source,
    model_folder: str,
    output: str,
    model: str = "power",
) -> JobResult:
    """Score every row of a predict table with a saved model."""
    saved_model = ModelStore(spark, model_folder).load(model)
    output_df = Table(spark, output).write(
        score_hours(read_table(spark, source, schemas.KEYED_HOURS), saved_model.model)
    )
    return JobResult(
        "predict",
        {"predictions": output_df},
        {
            "model_version": saved_model.version,
            **_compute_prediction_metrics(output_df),
        },
    )


def train_site_models(
    spark: SparkSession,
    source: Source,
    output_folder: str,
    settings: Settings = Settings(),
    *,
    is_stored: bool = False,
) -> JobResult:
    """Fit one ridge model per site, and write `models` for scoring and `coefficients` for inspection."""
    models_table, coefficients_table = (
        Table(spark, join_path(output_folder, name))
        for name in ("models", "coefficients")
    )
    train_df = read_table(spark, source, schemas.LABELLED_HOURS)
    with training_set(
        train_df, settings.model, with_levels=False, is_stored=is_stored
    ) as data:
        models_df = models_table.write(per_site.fit_site_models(data, settings.model))
        coefficients_df = coefficients_table.write(
            per_site.build_site_coefficient_table(data, models_df)
        )
    return JobResult(
        "site models", {"models": models_df, "coefficients": coefficients_df}
    )


def predict_per_site(
    spark: SparkSession, source: Source, site_models: Source, output: str
) -> JobResult:
    """Score each row of a predict table with its site's saved model. Sites without a model are not scored."""
    models_df = read_table(
        spark, site_models, StructType.fromDDL(per_site.SITE_MODEL_SCHEMA)
    )
    predictions_df = per_site.with_site_prediction(
        read_table(spark, source, schemas.KEYED_HOURS), models_df, POWER
    )
    output_df = Table(spark, output).write(
        predictions_df.select(*FARM_HOUR, isnotnull(POWER).alias("scored"), POWER)
    )
    return JobResult(
        "predict per site",
        {"predictions": output_df},
        _compute_prediction_metrics(output_df),
    )


def export_predictions(
    spark: SparkSession,
    source: Source,
    test_hours: Source,
    output: str,
    sites: Source | None = None,
) -> JobResult:
    """Export predictions for the requested hours as CSV with one column per farm, for later runs to attach.

    Rows are sorted by site and hour across the output files, when read in file name order.
    Only sites in the `sites` table are exported; by default, all sites that have predictions.
    """
    predictions_df = read_table(spark, source, schemas.LABELLED_HOURS)
    sites_df = (
        (predictions_df if sites is None else read_table(spark, sites))
        .select(SITE)
        .distinct()
    )
    requested_df = get_requested_hours(
        read_table(spark, test_hours, schemas.TEST_HOURS).join(
            sites_df, SITE, "left_semi"
        )
    )
    wide_df = requested_df.join(pivot_farms(predictions_df), list(SITE_HOUR), "left")
    output_df = Table(spark, output).write(wide_df.orderBy(*SITE_HOUR), "csv")
    missing_count = count_if(coalesce(*METERED_FARMS).isNull()).alias(
        "n_hours_without_prediction"
    )
    return JobResult(
        "export",
        {"wide": output_df},
        output_df.agg(count("*").alias("n_hours"), missing_count).first().asDict(),
    )


def validate_uploads(
    spark: SparkSession,
    source: Source,
    output_folder: str,
    model_folder: str | None = None,
    model: str = "power",
    settings: Settings = Settings(),
) -> JobResult:
    """Write every upload's validation result to `verdicts`, and the rejected ones also to `quarantine`.

    Uploads must contain the saved model's input columns, or the standard inputs if no model folder is given.
    """
    upload_schema = UploadSchema(
        STANDARD_INPUTS, [FARM_NAME], settings.uploads.header_names
    )
    if model_folder is not None:
        design = ModelStore(spark, model_folder).load(model).model.design
        upload_schema = replace(
            upload_schema, numbers=design.numeric, texts=design.categorical
        )
    verdicts_df = verdicts(
        inspect_uploads(read_table(spark, source, schemas.UPLOADS), upload_schema)
    )
    output_df = Table(spark, join_path(output_folder, "verdicts")).write(verdicts_df)
    quarantine_df = Table(spark, join_path(output_folder, "quarantine")).write(
        filter_rejected_uploads(output_df)
    )
    return JobResult("validate", {"verdicts": output_df, "quarantine": quarantine_df})


def score_files(
    spark: SparkSession,
    files_folder: str,
    model_folder: str,
    output_folder: str,
    model: str = "power",
    settings: Settings = Settings(),
) -> JobResult:
    """Score every feature CSV under a folder with a saved model, applying the upload validation rules.

    `predictions` has one row per line of each valid file. `quarantine` lists the rejected files and the reason.
    """
    saved_model = ModelStore(spark, model_folder).load(model)
    upload_schema = UploadSchema(
        saved_model.model.design.numeric,
        saved_model.model.design.categorical,
        settings.uploads.header_names,
    )
    files_df = read_text_files(spark, files_folder)
    uploads_df = files_df.withColumns(
        {UPLOAD: struct(PATH, FILE_ID), SITE: lit(None).cast("bigint")}
    )
    with materialized(inspect_uploads(uploads_df, upload_schema)) as inspected_df:
        scored_df = get_accepted_lines(inspected_df, upload_schema).withColumn(
            "prediction", saved_model.model.prediction()
        )
        outputs = {
            "predictions": scored_df.select(
                f"{UPLOAD}.*", LINE, *upload_schema.texts, "prediction"
            ),
            "quarantine": filter_rejected_uploads(verdicts(inspected_df))
            .select(f"{UPLOAD}.*", "*")
            .drop(UPLOAD, SITE),
        }
        tables = {
            name: Table(spark, join_path(output_folder, name)).write(df)
            for name, df in outputs.items()
        }
    counts = {
        "n_predictions": tables["predictions"].count(),
        "n_refused_files": tables["quarantine"].count(),
    }
    return JobResult(
        "score files", tables, {"model_version": saved_model.version, **counts}
    )


def _compute_prediction_metrics(predictions_df: DataFrame) -> dict[str, object]:
    counts = (count("*").alias("n_rows"), count_if("scored").alias("n_predictions"))
    return (
        predictions_df.agg(*counts, *time_span(when(col("scored"), col(TIME))))
        .first()
        .asDict()
    )
