"""Minimum covariance determinant estimates for any number of groups, in built-in functions only.

Concentration steps (Rousseeuw and Van Driessen, 1999) run from two fixed starts, over all points. A step sums
the points' moments in narrow rings of distance and then takes rings from the inside out, the last one in
part. So it is one pre-aggregated pass however large a group is, and tied points are treated alike.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, count, product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    floor,
    inline,
    least,
    lit,
    log,
    median,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from gustline.errors import require
from gustline.llm.frames import broadcast_if_small, stored

GROUP = "group"
POINT_COLUMN = "point"

# A ring spans about 3% of squared distance.
_BINS_PER_LOG_UNIT = 32
_REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class McdSettings:
    """The estimate rests on the `support` share of a group's points that lie closest together.

    `ridge` is added to every variance, so that a statistic which most points agree on has a scale. A start is
    settled when a step lowers the logarithm of its determinant by less than `tolerance`, or after `max_steps`.
    """

    support: float = 0.6
    ridge: float = 1.0
    tolerance: float = 0.01
    max_steps: int = 20

    def __post_init__(self) -> None:
        require(
            0.5 <= self.support < 1 and self.ridge > 0,
            "support must be from 0.5 to below 1, and ridge positive",
        )


def fit_mcd(
    points: DataFrame, size: int, settings: McdSettings = McdSettings()
) -> DataFrame:
    """Per `group` of the arrays `point` with `size` finite values: `n_points`, `center`, `precision` and `log_det`.

    The precision is the inverse covariance, row after row. The best start is reweighted once, on the points
    inside its 97.5% ellipsoid. `points` is read once per step, so pass it stored. The result is stored.
    """
    fits = stored(_initial_estimates(points, size, settings.ridge))
    for _ in range(settings.max_steps):
        is_settled = col("gain") < settings.tolerance
        if fits.filter(~is_settled).isEmpty():
            break
        stepped = _run_concentration_step(
            points, fits.filter(~is_settled), size, settings
        )
        fits = stored(stepped.unionByName(fits.filter(is_settled)))

    best = fits.groupBy(GROUP).agg(
        F.min(struct("log_det", "start", "n_points", "center", "precision")).alias(
            "fit"
        )
    )
    fitted = points.join(broadcast_if_small(stored(best.select(GROUP, "fit.*"))), GROUP)
    inside = fitted.filter(
        squared_mahalanobis_distance(size)
        <= chi_square_quantile(_REWEIGHTING_QUANTILE, size)
    )
    sums = inside.groupBy(GROUP, "n_points").agg(
        *(F.sum(term).alias(name) for name, term in _moment_columns(size).items())
    )
    return stored(
        sums.select(
            GROUP,
            "n_points",
            inline(_estimate_from_moments(size, _REWEIGHTING_QUANTILE, settings.ridge)),
        )
    )


def squared_mahalanobis_distance(
    size: int,
    point: str = POINT_COLUMN,
    center: str = "center",
    precision: str = "precision",
) -> Column:
    """The squared Mahalanobis distance of a point, from the names of three array columns."""
    offsets = [col(point)[axis] - col(center)[axis] for axis in range(size)]
    terms = (
        (1 if row == column else 2)
        * col(precision)[row * size + column]
        * offsets[row]
        * offsets[column]
        for row, column in combinations_with_replacement(range(size), 2)
    )
    return reduce(add, terms)


def chi_square_cdf(value: float, degrees: int) -> float:
    """The share of a chi-square distribution below a positive value, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    total = 0.0
    term = math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
    for number in count(1):
        total = total + term
        term = term * half / (shape + number)
        if term <= total * 1e-16:
            return total


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which that share of a chi-square distribution lies."""
    low, high = 0.0, 200.0 + 4 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _moment_columns(size: int) -> dict[str, Column]:
    axes = [col(POINT_COLUMN)[axis] for axis in range(size)]
    products = {
        f"sum_{i}_{j}": axes[i] * axes[j]
        for i, j in combinations_with_replacement(range(size), 2)
    }
    return {
        "weight": lit(1.0),
        **{f"sum_{i}": axes[i] for i in range(size)},
        **products,
    }


def _initial_estimates(points: DataFrame, size: int, ridge: float) -> DataFrame:
    """The plain mean and covariance, and a sphere around the medians of the rounded values."""
    unit = math.sqrt(ridge)
    moments = (F.sum(term).alias(name) for name, term in _moment_columns(size).items())
    medians = array(
        *(median(rint(col(POINT_COLUMN)[axis] / unit)) * unit for axis in range(size))
    )
    sums = points.groupBy(GROUP).agg(*moments, medians.alias("center"))
    identity = lit(
        [float(row == column) for row, column in product(range(size), repeat=2)]
    )
    sphere = struct("center", identity.alias("precision"), lit(0.0).alias("log_det"))
    starts = sums.select(
        GROUP,
        col("weight").cast("bigint").alias("n_points"),
        posexplode(concat(_estimate_from_moments(size, 1, ridge), array(sphere))).alias(
            "start", "fit"
        ),
    )
    unknown = lit(math.inf)
    return starts.select(
        GROUP,
        "n_points",
        "start",
        "fit.center",
        "fit.precision",
        unknown.alias("log_det"),
        unknown.alias("gain"),
    )


def _run_concentration_step(
    points: DataFrame, fits: DataFrame, size: int, settings: McdSettings
) -> DataFrame:
    keys = [GROUP, "n_points", "start", "log_det_before"]
    moments = _moment_columns(size)
    fitted = points.join(
        broadcast_if_small(fits.withColumnRenamed("log_det", "log_det_before")), GROUP
    )
    ring = floor(_BINS_PER_LOG_UNIT * log(squared_mahalanobis_distance(size) + 1e-3))
    rings = fitted.groupBy(*keys, ring.alias("ring")).agg(
        *(F.sum(term).alias(name) for name, term in moments.items())
    )
    further_in = F.sum("weight").over(Window.partitionBy(*keys).orderBy("ring")) - col(
        "weight"
    )
    share = least(
        (ceil(settings.support * col("n_points")) - further_in) / col("weight"),
        lit(1.0),
    )
    taken = rings.withColumn("share", share).filter("share > 0")
    sums = taken.groupBy(*keys).agg(
        *(F.sum(col("share") * col(name)).alias(name) for name in moments)
    )
    stepped = sums.select(
        *keys, inline(_estimate_from_moments(size, settings.support, settings.ridge))
    )
    return stepped.withColumn("gain", col("log_det_before") - col("log_det")).drop(
        "log_det_before"
    )


def _estimate_from_moments(size: int, share: float, ridge: float) -> Column:
    """An array of one struct of center, precision and log_det, from the moments of the innermost share of points.

    The covariance is widened to what all of a normal sample would have, and inverted by the sweep operator.
    """
    widening = share / chi_square_cdf(chi_square_quantile(share, size), size + 2)
    means = [col(f"sum_{axis}") / col("weight") for axis in range(size)]

    def covariance(row: int, column: int) -> Column:
        centred = (
            col(f"sum_{min(row, column)}_{max(row, column)}") / col("weight")
            - means[row] * means[column]
        )
        return widening * centred + (ridge if row == column else 0.0)

    def sweep(state: Column, axis: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[axis * (size + 1)]

        def swept(value: Column, cell: Column) -> Column:
            row = (cell / size).cast("int")
            column = cell % size
            return (
                when((row == axis) & (column == axis), -1 / pivot)
                .when((row == axis) | (column == axis), value / pivot)
                .otherwise(
                    value
                    - matrix[row * size + axis] * matrix[axis * size + column] / pivot
                )
            )

        return struct(
            transform(matrix, swept).alias("matrix"),
            (state["log_det"] + log(pivot)).alias("log_det"),
        )

    def finish(state: Column) -> Column:
        precision = transform(state["matrix"], lambda value: -value)
        return array(
            struct(
                array(*means).alias("center"),
                precision.alias("precision"),
                state["log_det"].alias("log_det"),
            )
        )

    matrix = array(*(covariance(*cell) for cell in product(range(size), repeat=2)))
    first = struct(matrix.alias("matrix"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), first, sweep, finish)
