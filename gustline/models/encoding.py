"""Feature encoding: standardize numeric columns and one-hot encode categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    expr,
    lit,
    posexplode,
    stddev_pop,
    transform,
    when,
)
from pyspark.sql.types import NumericType

from gustline.errors import DataError
from gustline.operators.batches import Batch, as_matrix


def indicator_prefix(column: str) -> str:
    """Return the name prefix for a categorical column's one-hot indicators."""
    return f"cat__{column}_"


@dataclass(frozen=True)
class Design:
    """The ordered features of a model: numeric columns, followed by one indicator per (column, value) pair."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    levels: tuple[tuple[str, str], ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        max_levels: int | None = None,
    ) -> tuple["Design", int]:
        """Return a design built from the distinct category values in `df`, sorted bytewise, and the row count."""
        row_count_marker = lit(None).cast("string")
        values = posexplode(
            array(row_count_marker, *(col(name).cast("string") for name in categorical))
        )
        exploded_df = df.select(values).filter(
            (col("pos") == 0) | col("col").isNotNull()
        )
        counts_df = exploded_df.groupBy("pos", "col").count()
        value_counts = sorted(
            counts_df.collect()
            if max_levels is None
            else counts_df.take(max_levels + 2)
        )
        if max_levels is not None and len(value_counts) > max_levels + 1:
            raise DataError(
                f"{', '.join(categorical)} can't be encoded: more values than max_levels, {max_levels}"
            )
        levels = tuple(
            (categorical[pos - 1], value) for pos, value, _ in value_counts[1:]
        )
        return cls(tuple(numeric), tuple(categorical), levels), (
            value_counts[0][2] if value_counts else 0
        )

    @property
    def names(self) -> list[str]:
        """The feature names, as they appear in coefficient tables."""
        indicators = (indicator_prefix(column) + value for column, value in self.levels)
        return [*(f"num__{name}" for name in self.numeric), *indicators]

    def check_columns(self, df: DataFrame) -> None:
        """Raise DataError if an input column is missing or a numeric input has a non-numeric type."""
        column_types = {field.name: field.dataType for field in df.schema}
        invalid_columns = [
            name
            for name in self.numeric
            if not isinstance(column_types.get(name), NumericType)
        ]
        invalid_columns += [
            name for name in self.categorical if name not in column_types
        ]
        if invalid_columns:
            raise DataError(
                f"model inputs are absent or of the wrong type: {', '.join(invalid_columns)}"
            )

    def is_complete(self) -> Column:
        """Return a predicate that is true when all numeric features are non-null."""
        return expr(
            " AND ".join(["true", *(f"`{name}` IS NOT NULL" for name in self.numeric)])
        )

    def by_input(self, batch: Batch, *extra_rows: np.ndarray) -> np.ndarray:
        """Convert a batch of packed numbers and category strings to a matrix with one row per feature, plus `extra_rows`."""
        indicators = (
            pc.equal(batch[column], value).fill_null(False)
            for column, value in self.levels
        )
        one_hot = (indicator.to_numpy(zero_copy_only=False) for indicator in indicators)
        return np.ascontiguousarray(
            np.vstack([as_matrix(batch).T, *one_hot, *extra_rows])
        )


@dataclass(frozen=True)
class Encoding:
    """A design with the mean and scale of each numeric feature. Indicators are not scaled."""

    design: Design
    centres: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> "Encoding":
        """Fit each numeric column's mean and population standard deviation (1 if constant), ignoring nulls."""
        design, _ = Design.of(df, numeric, categorical)
        agg_exprs = (
            array(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in numeric
        )
        means, stddevs = zip(*df.agg(*agg_exprs).first(), strict=True)
        return cls(design, means, tuple(stddev or 1.0 for stddev in stddevs))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `<column>_scaled` per numeric column and a one-hot `indicators` array. Unseen values encode as zeros."""
        scaling_params = zip(
            self.design.numeric, self.centres, self.scales, strict=True
        )
        scaled_columns = {
            f"{name}_scaled": (col(name) - lit(mean)) / scale
            for name, mean, scale in scaling_params
        }
        one_hot = concat(
            array().cast("array<int>"), *map(self._indicators, self.design.categorical)
        )
        return df.withColumns({**scaled_columns, "indicators": one_hot})

    def _indicators(self, column: str) -> Column:
        values = lit(
            [value for name, value in self.design.levels if name == column]
        ).cast("array<string>")
        return transform(
            values,
            lambda value: col(column).cast("string").eqNullSafe(value).cast("int"),
        )
