"""Fit and evaluate the power model on multiple subsets using shared passes over the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from gustline.errors import DataError
from gustline.models.encoding import Design, Encoding
from gustline.models.extra_trees import compute_split_gains
from gustline.models.moments import Moments, compute_subset_moments
from gustline.models.power_model import POWER_OFFSET, PowerModel
from gustline.models.settings import ModelSettings
from gustline.models.training_set import TrainingSet, get_subset_masks
from gustline.names import POWER
from gustline.operators.batches import sum_over_batches
from gustline.session import run_concurrently
from gustline.sources.formats import create_single_partition_df


@dataclass(frozen=True)
class FitStatistics:
    """Sufficient statistics for fitting the model with any ridge penalty and feature selection factor."""

    design: Design
    moments: Moments
    gains: np.ndarray | None = None

    def model(self, settings: ModelSettings) -> PowerModel:
        """Scale and select features, then fit the ridge model. Categories absent from the rows are excluded."""
        moments = self.moments
        n_numeric = len(self.design.numeric)
        is_numeric = np.arange(len(self.design.names)) < n_numeric
        is_present = is_numeric | (moments.high[:-1] > 0)
        has_variance = (moments.low < moments.high)[:-1] & (
            np.diag(moments.scatter)[:-1] > 0
        )

        is_scaled = is_numeric & settings.standardise
        centres = np.where(
            is_scaled, np.where(has_variance, moments.mean[:-1], moments.low[:-1]), 0.0
        )
        scales = np.where(
            is_scaled & has_variance,
            np.sqrt(np.diag(moments.scatter)[:-1] / moments.n_rows),
            1.0,
        )

        is_selected, importances = is_present, None
        if settings.select:
            # With too few rows for any split, fall back to equal importance for all non-constant features.
            scores = next(
                candidate
                for candidate in (self.gains, has_variance, is_present)
                if candidate.any()
            )
            normalised = scores / scores.sum()
            is_selected = is_present & (
                normalised >= settings.factor * np.median(normalised[is_present])
            )
            importances = tuple(normalised[is_present].tolist())

        is_active = (
            is_selected & has_variance if settings.fit_intercept else is_selected
        )
        weights, intercept = _solve_ridge(moments, centres, scales, is_active, settings)
        design = replace(
            self.design,
            levels=tuple(compress(self.design.levels, is_present[n_numeric:])),
        )
        encoding = Encoding(
            design,
            tuple(centres[:n_numeric].tolist()),
            tuple(scales[:n_numeric].tolist()),
        )
        coefficients = (
            weight if selected else None
            for weight, selected in zip(weights.tolist(), is_selected, strict=True)
        )
        return PowerModel(
            encoding, tuple(compress(coefficients, is_present)), intercept, importances
        )


def _solve_ridge(
    moments: Moments,
    centres: np.ndarray,
    scales: np.ndarray,
    is_active: np.ndarray,
    settings: ModelSettings,
) -> tuple[np.ndarray, float]:
    """Solve the ridge normal equations for the encoded features. The intercept isn't penalised."""
    all_scales = np.append(scales, 1.0)
    mean = (moments.mean - np.append(centres, 0.0)) / all_scales
    gram = moments.scatter / np.outer(all_scales, all_scales)
    if not settings.fit_intercept:
        gram = gram + moments.n_rows * np.outer(mean, mean)
    active_idx = np.flatnonzero(is_active)
    penalised = gram[np.ix_(active_idx, active_idx)] + settings.alpha * np.eye(
        len(active_idx)
    )
    weights = np.zeros(len(is_active))
    weights[active_idx] = np.linalg.solve(penalised, gram[active_idx, -1])
    return weights, (
        float(mean[-1] - mean[:-1] @ weights) if settings.fit_intercept else 0.0
    )


def fit_subsets(
    data: TrainingSet, subsets: Sequence[Column], settings: ModelSettings
) -> list[FitStatistics]:
    """Compute fit statistics for each subset in two shared passes. Rows outside a subset don't affect its fit."""
    moments, gains = run_concurrently(
        data.rows.sparkSession,
        lambda: compute_subset_moments(data, subsets),
        lambda: (
            compute_split_gains(data, subsets, settings)
            if settings.select
            else [None] * len(subsets)
        ),
    )
    if any(subset_moments is None for subset_moments in moments):
        raise DataError(
            f"{data.n_rows} complete metered rows are too few to fit the model"
        )
    return [
        FitStatistics(data.design, *stats) for stats in zip(moments, gains, strict=True)
    ]


def fit_all_rows(data: TrainingSet, settings: ModelSettings) -> FitStatistics:
    """Compute fit statistics for the whole training set."""
    return fit_subsets(data, [lit(True)], settings)[0]


class ErrorMetrics(NamedTuple):
    """Mean absolute and mean squared errors on the original power scale, with one entry per model."""

    mae: np.ndarray
    mse: np.ndarray


def evaluate_models(
    data: TrainingSet, trials: Sequence[tuple[Column, Sequence[PowerModel]]]
) -> list[ErrorMetrics]:
    """Compute error metrics for each (subset, models) trial in a single pass."""
    design = data.design
    n_models = max(len(models) for _, models in trials)
    trial_params = []
    for _, models in trials:
        origin = np.pad(models[0].encoding.centres, (0, len(design.levels)))
        slopes, intercepts = zip(
            *(model.weights(design, origin) for model in models), strict=True
        )
        trial_params.append(
            (origin[:, None], np.array(slopes), np.array(intercepts)[:, None])
        )
    shape = (len(trials), 3, n_models)

    def sum_errors(batch: pa.RecordBatch) -> np.ndarray:
        features = design.by_input(batch)
        power = batch[POWER].to_numpy()
        sums = np.zeros(shape)
        for result, mask, (origin, slopes, intercepts) in zip(
            sums, get_subset_masks(batch), trial_params, strict=True
        ):
            with np.errstate(over="ignore"):
                predictions = (
                    np.exp(
                        slopes @ (features.compress(mask, axis=1) - origin) + intercepts
                    )
                    - POWER_OFFSET
                )
                errors = np.abs(predictions - power[mask])
                result[:2, : len(slopes)] = errors.sum(axis=1), (errors * errors).sum(
                    axis=1
                )
            result[2] = mask.sum()
        return sums

    totals = sum_over_batches(
        data.for_tasks([subset for subset, _ in trials]), sum_errors, shape
    )
    return [
        ErrorMetrics(*(sums[:2] / sums[2])[:, : len(models)])
        for sums, (_, models) in zip(totals, trials, strict=True)
    ]


def mean_absolute_error(data: TrainingSet, model: PowerModel) -> float:
    """Return the model's mean absolute error over all rows."""
    (metrics,) = evaluate_models(data, [(lit(True), [model])])
    return metrics.mae.item()


def build_coefficient_table(spark: SparkSession, model: PowerModel) -> DataFrame:
    """Return one row per feature with its importance and coefficient (null if not selected), plus an intercept row."""
    importances = model.importances or [None] * len(model.coefficients)
    features = zip(model.design.names, importances, model.coefficients, strict=True)
    rows = [
        (name, importance, weight is not None, weight)
        for name, importance, weight in features
    ]
    schema = "feature_name string, importance double, kept boolean, coefficient double"
    return create_single_partition_df(
        spark, [*rows, ("intercept", None, True, model.intercept)], schema
    )


def build_feature_selection_table(
    data: TrainingSet,
    percents: Sequence[int],
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Report which features are selected at each threshold, given as a percentage of the median importance."""
    stats = fit_all_rows(data, settings)
    rows = []
    for percent in percents:
        model = stats.model(replace(settings, factor=percent / 100))
        for name, importance, weight in zip(
            model.design.names, model.importances, model.coefficients, strict=True
        ):
            rows.append((percent, name, data.n_rows, importance, weight is not None))
    schema = "threshold_percent int, feature_name string, n_rows bigint, importance double, kept boolean"
    return create_single_partition_df(data.rows.sparkSession, rows, schema)
