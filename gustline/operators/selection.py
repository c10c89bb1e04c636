"""Filter rows by period and power availability, and select columns using include and exclude lists."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import NumericType

from gustline.errors import require_known
from gustline.functions.text import farm_number
from gustline.functions.times import BLIND_PERIOD, MODELLED_PERIOD, Period
from gustline.names import FARM_HOUR, FARM_NAME, POWER, SITE_HOUR

SUBSET = "subset"
FARM_NUMBER = "farm_number"


@dataclass(frozen=True)
class SplitSettings:
    """The training period for metered hours and the prediction period for unmetered hours."""

    train: Period = MODELLED_PERIOD
    predict: Period = BLIND_PERIOD

    def is_train(self) -> Column:
        """Return a predicate matching the rows of the train table."""
        return col(POWER).isNotNull() & self.train.contains()

    def is_predict(self) -> Column:
        """Return a predicate matching the rows of the predict table."""
        return col(POWER).isNull() & self.predict.contains()


def select_train_rows(
    features_df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the metered hours in the training period."""
    return features_df.filter(settings.is_train())


def select_predict_rows(
    features_df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return the unmetered hours in the prediction period, without the power column."""
    return features_df.filter(settings.is_predict()).drop(POWER)


def with_subset(
    features_df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Label each row as train or predict in a `subset` column, and drop rows that are neither."""
    subset = when(settings.is_train(), "train").when(settings.is_predict(), "predict")
    return features_df.withColumn(SUBSET, subset).filter(col(SUBSET).isNotNull())


def union_subsets(train: DataFrame, predict: DataFrame) -> DataFrame:
    """Union the train and predict tables, with a leading `subset` column identifying each row's source."""
    labelled_dfs = [
        df.select(lit(name).alias(SUBSET), "*")
        for name, df in (("train", train), ("predict", predict))
    ]
    return labelled_dfs[0].unionByName(labelled_dfs[1], allowMissingColumns=True)


@dataclass(frozen=True)
class Selection:
    """The columns and period that a model or report uses."""

    # None includes all columns except site, hour and power.
    include: tuple[str, ...] | None = None
    exclude: tuple[str, ...] = ()
    period: Period | None = None

    def features(self, df: DataFrame) -> list[str]:
        """Return the selected column names in order, excluding power. Unknown names raise an error."""
        require_known([*(self.include or ()), *self.exclude], df.columns, "column")
        included_columns = (
            [name for name in df.columns if name not in SITE_HOUR]
            if self.include is None
            else self.include
        )
        return [
            name
            for name in dict.fromkeys(included_columns)
            if name not in (*self.exclude, POWER)
        ]

    def numeric_features(self, df: DataFrame) -> list[str]:
        """Return the names of the selected columns that have a numeric type."""
        schema = df.schema
        return [
            name
            for name in self.features(df)
            if isinstance(schema[name].dataType, NumericType)
        ]

    def in_period(self, df: DataFrame) -> DataFrame:
        """Filter to the period, or return all rows if no period is set."""
        return df if self.period is None else df.filter(self.period.contains())

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter to the period and select the farm and hour keys, the features and power, in that order."""
        return self.in_period(df).select(
            *dict.fromkeys([*FARM_HOUR, *self.features(df), POWER])
        )


def complete_numeric_rows(
    df: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Select the farm and hour keys, farm number, numeric features and power, dropping rows with null values.

    Only the features and power are checked for nulls, so rows whose farm name has no number are kept.
    """
    numeric_columns = [
        name
        for name in (*selection.numeric_features(df), POWER)
        if name not in FARM_HOUR
    ]
    complete_df = selection.apply(df).dropna(subset=numeric_columns)
    return complete_df.select(
        *FARM_HOUR, farm_number(col(FARM_NAME)).alias(FARM_NUMBER), *numeric_columns
    )


def select_analysis_rows(
    train: DataFrame, selection: Selection = Selection()
) -> tuple[DataFrame, dict[str, str]]:
    """Return complete rows with the farm encoded as a number, and a mapping from feature name to column name."""
    complete_df = complete_numeric_rows(train, selection)
    feature_columns = {name: name for name in selection.numeric_features(train)}
    if FARM_NAME not in selection.features(train):
        return complete_df.drop(FARM_NUMBER), feature_columns
    numbered_farms_df = complete_df.filter(
        col(FARM_NAME).startswith("wp") & col(FARM_NUMBER).isNotNull()
    )
    return numbered_farms_df, feature_columns | {FARM_NAME: FARM_NUMBER}
