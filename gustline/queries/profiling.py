"""Profiling queries for the archived hourly data, its train table and prior predictions."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from gustline.names import FARM, FARM_HOUR, FARM_NAME, LEAD, MEASURES, POWER
from gustline.operators.attach import PRIOR_PREDICTION, with_prior_prediction
from gustline.operators.selection import Selection, select_analysis_rows
from gustline.plans import reports
from gustline.profiling import distributions, pairs, predictive_power, summaries
from gustline.queries import inputs
from gustline.settings import EXPLORED_FEATURES
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import cached, materialize, create_scratch_folder

_RAW_MEASURES = (*MEASURES, POWER)


def exploratory_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations (overall and per farm name) and box plot statistics for twelve train table columns."""
    with cached(
        inputs.train(spark, folder, (*FARM_HOUR, *EXPLORED_FEATURES, POWER))
    ) as train_df:
        report = reports.exploratory_report(
            spark, train_df, create_scratch_folder(spark, "report")
        )
    return reports.union_sections(report, "corr", "box")


def correlation_all_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between all numeric columns of the train table."""
    train_df = inputs.train(spark, folder)
    return pairs.compute_correlations(
        pairs.merge_moments(
            pairs.compute_partial_pair_moments(
                train_df, sorted(_numeric_columns(train_df))
            )
        )
    )


def correlation_by_farm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-farm correlations between lead time, wind measures and power."""
    moments_df = pairs.compute_pair_moments(
        inputs.series(spark, folder).rows,
        FARM,
        list(combinations((LEAD, *_RAW_MEASURES), 2)),
    )
    return pairs.compute_correlations(moments_df, FARM, decimals=2)


def box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, whiskers, notches and outlier counts for each farm's raw measures."""
    return distributions.box_statistics(
        inputs.series(spark, folder), distributions.identity_measures(_RAW_MEASURES)
    )


def pair_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the regression lines for a pair plot of the raw measures, per farm name."""
    moments_df = pairs.compute_pair_moments(
        inputs.hours(spark, folder), [FARM_NAME], list(combinations(_RAW_MEASURES, 2))
    )
    return pairs.compute_regressions(moments_df, [FARM_NAME])


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute density curves of the raw measures per farm name, for the diagonal of the pair plot."""
    return distributions.compute_density_curves(
        materialize(inputs.hours(spark, folder)), [FARM_NAME], _RAW_MEASURES
    )


def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate summary statistics for every numeric column of the train table in a single pass."""
    train_df = inputs.train(spark, folder)
    return distributions.compute_approx_column_stats(
        train_df, _numeric_columns(train_df)
    )


def predictive_power_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the predictive power score for every ordered pair of train table columns."""
    analysis_df, feature_cols = select_analysis_rows(inputs.train(spark, folder))
    with cached(analysis_df) as cached_df:
        return predictive_power.predictive_power_matrix(cached_df, feature_cols)


def predictive_power_by_farm(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each wind measure's predictive power score against power output, per farm."""
    return predictive_power.predictive_power_by_series(
        inputs.series(spark, folder), MEASURES
    )


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-farm error metrics for the prior predictions against metered power."""
    joined_df = with_prior_prediction(
        inputs.hours(spark, folder), DataFolder(spark, folder).prior_predictions()
    )
    return summaries.prediction_errors(joined_df, PRIOR_PREDICTION)


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and time range of prior predictions for each farm that has any."""
    return summaries.prediction_summary(DataFolder(spark, folder).prior_predictions())


def _numeric_columns(train_df: DataFrame) -> list[str]:
    return [*Selection().numeric_features(train_df), POWER]
