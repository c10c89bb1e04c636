"""Jobs that profile a stored training table. They write the data for plots but do not render them."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, to_json, when

from gustline.errors import require_known
from gustline.models.forest import IS_TEST, fit_holdout_forest
from gustline.models.permutation import permutation_importance
from gustline.names import POWER, TIME_ORDER
from gustline.operators.panel import Panel
from gustline.operators.quantiles import COUNT, MEASURE
from gustline.plans.result import JobResult
from gustline.profiling import pairs
from gustline.profiling.distributions import (
    identity_measures,
    box_statistics,
    compute_density_curves,
    z_scores,
)
from gustline.profiling.pairs import CATEGORY
from gustline.profiling.predictive_power import predictive_power_matrix
from gustline.profiling.summaries import prediction_errors
from gustline.session import run_concurrently
from gustline.settings import ExplorationSettings, Settings
from gustline.sources import schemas
from gustline.sources.files import join_path
from gustline.sources.readers import Source, read_table
from gustline.sources.table import Table

ALL_CATEGORIES = "all"


def exploratory_report(
    spark: SparkSession,
    source: Source,
    report_folder: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Write one small table per configured section: correlations, box plots, pair plot regressions and densities."""
    train_df = read_table(spark, source, schemas.LABELLED_HOURS)
    exploration_settings = settings.exploration
    require_known([exploration_settings.category], train_df.columns, "column")
    features = [*exploration_settings.features.numeric_features(train_df), POWER]
    period_df = exploration_settings.features.in_period(train_df)

    def write_section(section: str) -> DataFrame:
        return Table(spark, join_path(report_folder, section)).write(
            _SECTION_BUILDERS[section](period_df, features, exploration_settings)
        )

    sections = list(dict.fromkeys(exploration_settings.sections))
    tables = run_concurrently(
        spark, *(partial(write_section, section) for section in sections)
    )
    return JobResult("explore", dict(zip(sections, tables, strict=True)))


def export_as_csv(spark: SparkSession, source: Source, output: str) -> JobResult:
    """Export a stored table as CSV with a header, for plotting.

    Rows are sorted by site, hour and farm, where those columns exist. Arrays are serialized as JSON.
    """
    df = read_table(spark, source)
    if sort_cols := [name for name in TIME_ORDER if name in df.columns]:
        df = df.orderBy(*sort_cols)
    serialized_df = df.withColumns(
        {name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")}
    )
    table = Table(spark, output)
    return JobResult(
        "copy",
        {"csv": table.write(serialized_df, "csv")},
        {"folder": table.data_folders()[0]},
    )


def union_sections(report: JobResult, *sections: str) -> DataFrame:
    """Union report sections that share a schema, adding the section name as the first column."""
    return reduce(
        DataFrame.unionByName,
        [report[name].select(lit(name).alias("section"), "*") for name in sections],
    )


def _build_correlation_section(
    rows: DataFrame, features: list[str], settings: ExplorationSettings
) -> DataFrame:
    """Return the correlation matrix's lower triangle per category, and overall by pooling the categories' moments."""
    partials_df = pairs.compute_partial_pair_moments(
        rows, features, col(settings.category)
    )
    exploded_df = partials_df.withColumn("pooled", explode(lit([True, False])))
    labelled_df = exploded_df.withColumn(
        CATEGORY, when(col("pooled"), ALL_CATEGORIES).otherwise(col(CATEGORY))
    )
    correlations_df = pairs.compute_correlations(
        pairs.merge_moments(labelled_df, ["pooled", CATEGORY]), [CATEGORY], decimals=2
    )
    return correlations_df.select(CATEGORY, "y", "x", "correlation").toDF(
        CATEGORY, "feature", "item", "value"
    )


def _build_box_plot_section(
    rows: DataFrame, features: list[str], settings: ExplorationSettings
) -> DataFrame:
    measures = (
        z_scores(rows, features)
        if settings.standardise_boxes
        else identity_measures(features)
    )
    box_stats_df = box_statistics(
        Panel.bounded(rows, rows.count(), keys=()), measures
    ).drop(COUNT)
    renamed_df = box_stats_df.withColumnsRenamed(
        {MEASURE: "feature", "n_outliers": "outliers"}
    )
    return renamed_df.unpivot("feature", None, "item", "value").select(
        lit(ALL_CATEGORIES).alias(CATEGORY), "*"
    )


def _build_regression_section(
    rows: DataFrame, features: list[str], settings: ExplorationSettings
) -> DataFrame:
    partials_df = pairs.compute_partial_pair_moments(
        rows, features, col(settings.category)
    )
    return pairs.compute_regressions(
        pairs.merge_moments(partials_df, [CATEGORY]), [CATEGORY]
    )


def _build_density_section(
    rows: DataFrame, features: list[str], settings: ExplorationSettings
) -> DataFrame:
    return compute_density_curves(
        rows.withColumn(CATEGORY, col(settings.category).cast("string")),
        [CATEGORY],
        features,
    )


_SECTION_BUILDERS = {
    "corr": _build_correlation_section,
    "box": _build_box_plot_section,
    "lines": _build_regression_section,
    "density": _build_density_section,
}


def importance_report(
    spark: SparkSession,
    source: Source,
    report_folder: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Write the features ranked by permutation importance to `importance`, plus `predictive_power` if enabled."""
    train_df = read_table(spark, source, schemas.LABELLED_HOURS)
    importance_settings = settings.importance
    with fit_holdout_forest(
        train_df, importance_settings.features, importance_settings.forest
    ) as holdout:
        reports = {
            "importance": permutation_importance(
                holdout,
                importance_settings.repeats,
                importance_settings.whisker,
                importance_settings.forest.seed,
            )
        }
        if importance_settings.predictive_power:
            reports["predictive_power"] = predictive_power_matrix(
                holdout.rows, holdout.features, importance_settings.forest.seed
            )
    tables = {
        name: Table(spark, join_path(report_folder, name)).write(df)
        for name, df in reports.items()
    }
    return JobResult(
        "importance", tables, {"n_test": holdout.n_test, **holdout.leaf_counts()}
    )


def evaluate_forest_baseline(
    spark: SparkSession, source: Source, output: str, settings: Settings = Settings()
) -> JobResult:
    """Write a random forest's predictions for the training and holdout rows, and report its holdout error."""
    train_df = read_table(spark, source, schemas.LABELLED_HOURS)
    importance_settings = settings.importance
    with fit_holdout_forest(
        train_df, importance_settings.features, importance_settings.forest
    ) as holdout:
        output_df = Table(spark, output).write(holdout.predictions())
    errors = prediction_errors(output_df.filter(IS_TEST), "prediction", keys=()).first()
    stats = {
        "n_test": errors.n_compared,
        "test_mae": errors.mae,
        **holdout.leaf_counts(),
    }
    return JobResult("forest", {"predictions": output_df}, stats)
