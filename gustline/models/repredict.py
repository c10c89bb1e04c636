"""Iterative prediction from lagged power, which must itself be imputed within unmetered periods."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gustline.features import FeatureSpec, Lags, with_features
from gustline.functions.numeric import clamp
from gustline.models.fitting import fit_all_rows
from gustline.models.settings import ModelSettings
from gustline.models.training_set import training_set
from gustline.names import FARM_HOUR, POWER, SPEED
from gustline.operators.attach import with_prior_prediction
from gustline.operators.panel import Panel
from gustline.operators.selection import Selection
from gustline.sources.scratch import checkpoint

_FILLED = "filled"


def predict_iteratively(
    hourly_panel: Panel,
    prior_predictions_df: DataFrame,
    n_iterations: int = 3,
    offsets: Sequence[int] = (1, 3, 24),
    alpha: float = 30.0,
) -> DataFrame:
    """Return the unmetered hours with the prior prediction (`estimate_0`) and the estimate after each iteration.

    Each iteration imputes missing power with the latest estimates, fits an unscaled ridge model on speed and
    lags of the imputed power, and predicts again. Rows with missing features keep their previous estimate.
    """
    lags = Lags(_FILLED, tuple(offsets))
    spec = FeatureSpec((lags,), drop=(_FILLED,), cut_warmup=False)
    selection = Selection(include=(SPEED, *lags.outputs))
    settings = ModelSettings(
        inputs=selection, categorical=(), alpha=alpha, standardise=False, select=False
    )
    estimate_cols = [f"estimate_{i}" for i in range(n_iterations + 1)]

    def run_iteration(panel: Panel, previous_col: str, current_col: str) -> Panel:
        imputed = panel.transform(
            lambda df: df.withColumn(
                _FILLED, clamp(coalesce(POWER, previous_col), 0.0, 1.0)
            )
        )
        lagged = with_features(imputed, spec).transform(checkpoint)
        with training_set(lagged.rows, settings) as data:
            prediction = (
                fit_all_rows(data, settings).model(settings).prediction()
                if data.n_rows
                else lit(None)
            )
        estimate = coalesce(prediction, previous_col)
        return lagged.transform(
            lambda df: df.withColumn(current_col, estimate).drop(*lags.outputs)
        )

    panel = hourly_panel.transform(
        lambda df: with_prior_prediction(df, prior_predictions_df, estimate_cols[0])
    )
    for previous_col, current_col in pairwise(estimate_cols):
        panel = run_iteration(panel, previous_col, current_col)
    return panel.rows.filter(col(POWER).isNull()).select(*FARM_HOUR, *estimate_cols)
