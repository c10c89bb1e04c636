"""Impute missing power from a prior model's predictions so that power can be used as a feature."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from gustline.names import POWER, SITE, SITE_HOUR
from gustline.operators.forecasts import with_farm_value
from gustline.operators.panel import deduplicate_hours

PRIOR_PREDICTION = "earlier"
FILLED_POWER = "wp_pred"


def with_prior_prediction(
    hourly_df: DataFrame, predictions: DataFrame, name: str = PRIOR_PREDICTION
) -> DataFrame:
    """Add each farm-hour's prediction from a wide predictions table, which may contain duplicate rows."""
    return with_farm_value(hourly_df, deduplicate_hours(predictions, [SITE]), name)


def attach_predictions(
    hourly_df: DataFrame, predictions: DataFrame, fill_hours: DataFrame | None = None
) -> DataFrame:
    """Add `wp_pred` (metered power, falling back to the prior prediction) and its `origin`.

    If `fill_hours` (distinct site-hours) is given, only those hours are imputed, and a `listed` column flags them.
    """
    df = with_prior_prediction(hourly_df, predictions)
    prior = col(PRIOR_PREDICTION)
    if fill_hours is not None:
        flags_df = fill_hours.select(*SITE_HOUR, lit(True).alias("listed"))
        df = df.join(flags_df, list(SITE_HOUR), "left").select(
            *df.columns, isnotnull("listed").alias("listed")
        )
        prior = when(col("listed"), prior)
    origin = (
        when(col(POWER).isNotNull(), "metered")
        .when(prior.isNotNull(), "predicted")
        .otherwise("none")
    )
    return df.withColumns(
        {FILLED_POWER: coalesce(POWER, prior), "origin": origin}
    ).drop(PRIOR_PREDICTION)
