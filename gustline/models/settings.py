"""Settings for the model, hyperparameter tuning, and the random forest used for feature ranking."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gustline.errors import require, require_known
from gustline.features.standard import SECOND_DIFFERENCES, STANDARD_COLUMNS
from gustline.functions.times import MODELLED_PERIOD
from gustline.names import FARM_NAME
from gustline.operators.selection import Selection

_IGNORED_FEATURES = tuple(
    name for feature in SECOND_DIFFERENCES for name in feature.outputs
)

# Numeric inputs that the default settings select from the standard feature table.
STANDARD_INPUTS = tuple(
    name for name in STANDARD_COLUMNS if name not in _IGNORED_FEATURES
)

# Mean absolute error and mean squared error.
ERROR_METRIC_NAMES = ("mae", "mse")


@dataclass(frozen=True)
class ModelSettings:
    """Settings for ridge regression with feature selection based on randomised-tree importances."""

    name: str = "power"
    inputs: Selection = Selection(exclude=_IGNORED_FEATURES, period=MODELLED_PERIOD)
    categorical: tuple[str, ...] = (FARM_NAME,)
    # Maximum number of category levels. Capped because a global model solves a matrix with one row per input.
    max_levels: int = 1000
    # L2 penalty: the weight of the sum of squared coefficients relative to the sum of squared errors.
    alpha: float = 30.0
    fit_intercept: bool = True
    standardise: bool = True
    # Feature selection keeps inputs whose importance is at least `factor` times the median importance.
    select: bool = True
    factor: float = 1.0
    min_leaf_rows: int = 30
    # All rows are used: a larger table produces more trees rather than larger ones.
    rows_per_tree: int = 12_000
    # Number of trees each row is used in, regardless of table size. Rows are reshuffled for each assignment.
    trees_per_row: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        require(
            self.name and "/" not in self.name, "a model's name is one part of a path"
        )
        require(self.alpha > 0, "the ridge penalty must be positive")
        require(self.factor >= 0, "the selection factor can't be negative")
        require(
            min(self.min_leaf_rows, self.rows_per_tree, self.trees_per_row) >= 1,
            "tree sizes start at 1",
        )

    @property
    def deal(self) -> tuple[int, ...]:
        """The sampling parameters that, together with the data and leaf size, determine the feature importances."""
        return self.rows_per_tree, self.trees_per_row, self.seed


@dataclass(frozen=True)
class SplitterSettings:
    """Settings for independent random train/test splits. The test set size is rounded up."""

    count: int = 5
    test_share: float = 0.1

    def __post_init__(self) -> None:
        require(
            self.count >= 1 and 0 < self.test_share < 1,
            "splits need a count and a share between 0 and 1",
        )


@dataclass(frozen=True)
class LogSpace:
    """`count` log-spaced values from 10^first to 10^last."""

    first: float
    last: float
    count: int

    def __iter__(self) -> Iterator[float]:
        return (
            10.0**exponent
            for exponent in np.linspace(self.first, self.last, self.count).tolist()
        )


@dataclass(frozen=True)
class TuningSettings:
    """Settings for grid search with nested cross-validation."""

    enabled: bool = False
    alphas: tuple[float, ...] | LogSpace = LogSpace(-3, 1, 5)
    factors: tuple[float, ...] | LogSpace = (0.2, 0.6, 0.8, 1.0, 1.1)
    outer: SplitterSettings = SplitterSettings()
    inner: SplitterSettings = SplitterSettings()
    # Error metric used to select the best candidate on the inner splits.
    decide_by: str = "mae"

    def __post_init__(self) -> None:
        require_known([self.decide_by], ERROR_METRIC_NAMES, "error")
        require(self.candidates, "the tuning grid is empty")
        require(
            all(factor >= 0 and alpha > 0 for factor, alpha in self.candidates),
            "a grid value is out of range",
        )

    @property
    def candidates(self) -> list[tuple[float, float]]:
        """All (factor, alpha) pairs, in tie-breaking order."""
        return sorted(
            {
                (float(factor), float(alpha))
                for factor in self.factors
                for alpha in self.alphas
            }
        )


@dataclass(frozen=True)
class LearningCurveSettings:
    """Settings for a learning curve, with training sizes given as fractions of each split's training rows."""

    enabled: bool = False
    shares: tuple[float, ...] = (0.1, 0.325, 0.55, 0.775, 1.0)
    splits: SplitterSettings = SplitterSettings()

    def __post_init__(self) -> None:
        require(
            self.shares and all(0 < share <= 1 for share in self.shares),
            "shares lie above 0 and up to 1",
        )


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a random forest that predicts untransformed power and is evaluated on a holdout set."""

    test_share: float = 0.25
    trees: int = 20
    # Capped because every scoring task holds the whole forest in memory. Deeper trees gain less than 0.5%.
    max_depth: int = 18
    min_leaf_rows: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        require(0 < self.test_share < 1, "the held-out share lies between 0 and 1")
        require(
            min(self.trees, self.max_depth, self.min_leaf_rows) >= 1,
            "forest sizes start at 1",
        )
