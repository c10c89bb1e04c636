"""Random forest regression on untransformed power, used as a non-linear benchmark for the ridge model."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, rint

from gustline.errors import DataError
from gustline.models.binned_trees import (
    BINS_COLUMN,
    N_BINS,
    find_leaves,
    grow_trees,
    get_traversal_arrays,
    encode_bins,
)
from gustline.models.sampling import build_holdout_masks, ticket, with_row_hash
from gustline.models.settings import ForestSettings, SplitterSettings
from gustline.names import FARM_HOUR, POWER
from gustline.operators.batches import PACKED, as_matrix, pack_columns
from gustline.operators.selection import Selection, select_analysis_rows
from gustline.sources.formats import save
from gustline.sources.scratch import cached, materialized

IS_TEST = "is_test"

# As in Spark ML, bin edges are quantiles of a sample of about this many rows. The trees use all training rows.
_BIN_EDGE_SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class Forest:
    """A fitted forest, stored as per-feature bin edges and per-node arrays. The root nodes come first."""

    settings: ForestSettings
    edges: Sequence[np.ndarray]
    # Minimum and maximum training power. Predictions are clipped to this range to guard against rounding error.
    limits: tuple[float, float]
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: np.ndarray

    def predict(self, features: ArrayLike) -> np.ndarray:
        """Predict power for a single feature vector or for each row of a feature matrix."""
        features = np.asarray(features, float)
        return self.estimates(_bin_inputs(np.atleast_2d(features), self.edges)).reshape(
            features.shape[:-1]
        )

    def estimates(self, bins: np.ndarray) -> np.ndarray:
        """Return the mean prediction across trees for each row of binned features."""
        leaves = (
            find_leaves(self.feature, self.cut, self.left, root, bins)
            for root in range(self.settings.trees)
        )
        return (sum(map(self.value.take, leaves)) / self.settings.trees).clip(
            *self.limits
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Write one row per node. Values above the threshold go to node `left + 1`; leaves have a null threshold."""
        edges = np.array(
            [
                np.pad(
                    col_edges, (0, N_BINS + 1 - len(col_edges)), constant_values=np.nan
                )
                for col_edges in self.edges
            ]
        )
        threshold = pa.array(edges[self.feature, self.cut], from_pandas=True)
        columns = {
            "feature": self.feature,
            "threshold": threshold,
            "left": self.left,
            "value": self.value,
        }
        save(
            spark.createDataFrame(
                pa.table({"node": np.arange(len(self.left)), **columns})
            ),
            path,
        )


@dataclass(frozen=True)
class HoldoutForest:
    """Complete rows flagged with `is_test`, a feature-to-column mapping, and the forest fitted on the training rows."""

    rows: DataFrame
    features: Mapping[str, str]
    n_test: int
    fitted: Broadcast

    @property
    def forest(self) -> Forest:
        """The fitted forest from the broadcast variable."""
        return self.fitted.value

    def leaf_counts(self) -> dict[str, int]:
        """Count all leaves and those at the maximum depth, which could not be split further."""
        forest = self.forest
        is_leaf = forest.cut == N_BINS
        is_at_max_depth = forest.depth == forest.settings.max_depth
        return {
            "n_leaves": int(is_leaf.sum()),
            "n_leaves_at_max_depth": int(is_at_max_depth.sum()),
        }

    def with_prediction(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column to a DataFrame that contains the forest's feature columns."""
        broadcast_forest = self.fitted

        @arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_forest.value.predict(as_matrix(pa.table({PACKED: features})))
            )

        return df.withColumn(
            "prediction", predict_udf(pack_columns(list(self.features.values())))
        )

    def predictions(self) -> DataFrame:
        """Return the actual and predicted power for every row."""
        return self.with_prediction(self.rows).select(
            *FARM_HOUR, POWER, IS_TEST, "prediction"
        )


@contextmanager
def fit_holdout_forest(
    train: DataFrame,
    selection: Selection = Selection(),
    settings: ForestSettings = ForestSettings(),
) -> Iterator[HoldoutForest]:
    """Hold out a random fraction of the training table's complete rows and fit a forest on the rest."""
    complete_df, features = select_analysis_rows(train, selection)
    with cached(with_row_hash(complete_df)) as hashed_df:
        n_rows = hashed_df.count()
        (is_test,), n_test = build_holdout_masks(
            hashed_df, n_rows, SplitterSettings(1, settings.test_share), settings.seed
        )
        if n_test == n_rows:
            raise DataError(
                f"{n_rows} complete metered rows are too few to fit a forest"
            )
        split_df = hashed_df.withColumn(IS_TEST, is_test)
        forest = _fit_forest(
            split_df.where(~col(IS_TEST)),
            n_rows - n_test,
            list(features.values()),
            settings,
        )
        broadcast_forest = train.sparkSession.sparkContext.broadcast(forest)
        try:
            yield HoldoutForest(split_df, features, n_test, broadcast_forest)
        finally:
            broadcast_forest.unpersist()


def with_bins(
    df: DataFrame, columns: Sequence[str], edges: Sequence[np.ndarray]
) -> DataFrame:
    """Add the columns' bin indices. The trees only need these, and they take an eighth of the space."""

    @arrow_udf("binary")
    def bin_udf(features: pa.Array) -> pa.Array:
        return encode_bins(_bin_inputs(as_matrix(pa.table({PACKED: features})), edges))

    return df.withColumn(BINS_COLUMN, bin_udf(pack_columns(columns)))


def _fit_forest(
    df: DataFrame, n_rows: int, columns: Sequence[str], settings: ForestSettings
) -> Forest:
    """Fit a forest without bootstrapping: every tree uses all rows, and only each node's candidate features differ."""
    sample_df = df.where(
        ticket(settings.seed, "edges") % n_rows < _BIN_EDGE_SAMPLE_ROWS
    ).select(pack_columns(columns))
    edges = [_edges(values) for values in as_matrix(sample_df.toArrow()).T]
    min_power, max_power = df.agg(F.min(POWER), F.max(POWER)).first()
    # Quantise power to multiples of this step so that floating-point sums are exact and independent of order.
    step = 2.0 ** (math.frexp(n_rows * max(-min_power, max_power))[1] - 52)
    quantised_power = (rint(col(POWER).cast("double") / step) * step).alias(POWER)
    with materialized(
        with_bins(df, columns, edges).select(BINS_COLUMN, quantised_power)
    ) as binned_df:
        nodes = grow_trees(
            binned_df,
            *binned_df.agg(count("*"), F.sum(POWER)).first(),
            len(columns),
            settings,
        )
    means = nodes["total"] / nodes["size"]
    limits = (float(min_power), float(max_power))
    return Forest(
        settings,
        edges,
        limits,
        *get_traversal_arrays(nodes),
        means,
        nodes["depth"].copy(),
    )


def _edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values. Above `N_BINS` values, keep only those after each quantile."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.arange(len(distinct) - 1)
    if len(distinct) > N_BINS:
        quantile_idx = np.searchsorted(
            np.cumsum(counts), np.arange(1, N_BINS) * len(values) / N_BINS
        )
        lower_idx = np.unique(np.minimum(quantile_idx, len(distinct) - 2))
    return distinct[lower_idx] / 2 + distinct[lower_idx + 1] / 2


def _bin_inputs(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    columns = np.ascontiguousarray(features.T)
    bins = (
        (col_edges[:, None] < values).sum(axis=0, dtype=np.uint8)
        for col_edges, values in zip(edges, columns, strict=True)
    )
    return np.column_stack(list(bins))
