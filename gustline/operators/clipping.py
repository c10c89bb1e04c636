"""Clip outliers to bounds fitted per series and measure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from gustline.errors import require, require_known
from gustline.functions.numeric import clamp
from gustline.names import POWER
from gustline.operators.panel import Panel
from gustline.operators.quantiles import COUNT, MEASURE, with_quantiles
from gustline.registry import Registry


@dataclass(frozen=True)
class BoundsSpec:
    """Specifies how a clipping method computes a measure's lower and upper bounds.

    `limits` is called with the measure's exact per-series `quantiles`, followed by its `aggregates`.
    """

    limits: Callable[..., tuple[Column, Column]]
    quantiles: tuple[float, ...] = ()
    aggregates: tuple[Callable[[Column], Column], ...] = ()


CLIP_METHODS: Registry[Callable[["ClipSettings"], BoundsSpec]] = Registry("clip method")


@dataclass(frozen=True)
class ClipSettings:
    """Settings for the clipping method and the columns it applies to."""

    method: str = "quantile"
    lower: float = 0.05
    upper: float = 0.95
    iqr_factor: float = 1.5
    # All other double columns are clipped.
    exclude: tuple[str, ...] = ("hors", "wd", "wp")
    # "known" fits the bounds on metered hours only, so the test hours can't leak into training.
    fit_on: str = "all"

    def __post_init__(self) -> None:
        CLIP_METHODS.check(self.method)
        require(
            0 <= self.lower <= self.upper <= 1,
            "clip quantiles must satisfy 0 <= lower <= upper <= 1",
        )
        require(self.iqr_factor >= 0, "iqr_factor can't be negative")
        require_known([self.fit_on], ("all", "known"), "choice of rows to fit on")

    def measures(self, df: DataFrame) -> list[str]:
        """Return the names of the columns to clip."""
        return [
            name
            for name, data_type in df.dtypes
            if data_type == "double" and name not in self.exclude
        ]


@CLIP_METHODS.register("quantile")
def quantile_bounds(settings: ClipSettings) -> BoundsSpec:
    """Use the configured lower and upper quantiles as bounds."""
    return BoundsSpec(
        lambda low, high: (low, high), quantiles=(settings.lower, settings.upper)
    )


@CLIP_METHODS.register("iqr")
def iqr_bounds(settings: ClipSettings) -> BoundsSpec:
    """Use Tukey's fences as bounds: `iqr_factor` interquartile ranges below Q1 and above Q3."""

    def tukey_fences(q1: Column, q3: Column) -> tuple[Column, Column]:
        margin = (q3 - q1) * settings.iqr_factor
        return q1 - margin, q3 + margin

    return BoundsSpec(tukey_fences, quantiles=(0.25, 0.75))


def clip(
    panel: Panel, settings: ClipSettings = ClipSettings(), skip: Sequence[str] = ()
) -> Panel:
    """Clip values to their series' bounds. A series with no values to fit on is left unchanged.

    Use `skip` to avoid clipping measures that are unused downstream.
    """
    bounds = CLIP_METHODS[settings.method](settings)
    columns = panel.rows.columns
    fit_cols = {
        name: _mask_to_fit_rows(name, settings)
        for name in settings.measures(panel.rows)
        if name not in skip
    }
    if not fit_cols:
        return panel
    if bounds.quantiles:
        panel = with_quantiles(
            panel,
            {f"_{name}_q": value for name, value in fit_cols.items()},
            bounds.quantiles,
        )
    if bounds.aggregates:
        agg_fns = list(enumerate(bounds.aggregates))
        panel = panel.with_aggregates(
            {
                f"_{name}_{i}": fn(col)
                for name, col in fit_cols.items()
                for i, fn in agg_fns
            }
        )

    def clip_column(name: str) -> Column:
        quantiles = (F.col(f"_{name}_q")[i] for i in range(len(bounds.quantiles)))
        aggregates = (F.col(f"_{name}_{i}") for i in range(len(bounds.aggregates)))
        return clamp(F.col(name), *bounds.limits(*quantiles, *aggregates)).alias(name)

    return panel.transform(
        lambda df: df.select(
            *(clip_column(name) if name in fit_cols else name for name in columns)
        )
    )


def estimate_bounds(
    panel: Panel, settings: ClipSettings = ClipSettings(), rank_error: float = 0.001
) -> DataFrame:
    """Return approximate quantile bounds per series and measure, with exact counts of the values outside them."""
    measures = settings.measures(panel.rows)
    probabilities = [settings.lower, settings.upper]
    approx_quantiles = {
        f"_{name}_q": percentile_approx(
            _mask_to_fit_rows(name, settings), probabilities, round(1 / rank_error)
        )
        for name in measures
    }
    per_series = (
        panel.with_aggregates(approx_quantiles)
        .rows.groupBy(*panel.keys)
        .agg(_summarize_outliers(measures))
    )
    return per_series.select(*panel.keys, inline("measures")).filter(F.col(COUNT) > 0)


def _summarize_outliers(measures: Sequence[str]) -> Column:
    def summarize_measure(name: str) -> Column:
        value = F.col(name)
        low = F.col(f"_{name}_q")[0]
        high = F.col(f"_{name}_q")[1]
        return struct(
            lit(name).alias(MEASURE),
            count(value).alias(COUNT),
            F.min(low).alias("lower_bound"),
            F.min(high).alias("upper_bound"),
            count_if(value < low).alias("n_below"),
            count_if(value > high).alias("n_above"),
        )

    return array(*map(summarize_measure, measures)).alias("measures")


def _mask_to_fit_rows(name: str, settings: ClipSettings) -> Column:
    return (
        F.col(name)
        if settings.fit_on == "all"
        else when(F.col(POWER).isNotNull(), F.col(name))
    )
