"""Training data preparation and subset masks for batch passes over the data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, when

from gustline.errors import require, require_known
from gustline.models.encoding import Design
from gustline.models.power_model import POWER_OFFSET
from gustline.models.sampling import with_row_hash
from gustline.models.settings import ModelSettings
from gustline.names import FARM_HOUR, POWER
from gustline.operators.batches import PACKED, Batch, pack_columns
from gustline.sources.scratch import cached

_SUBSETS = "_subsets"
_USABLE = "_usable"


@dataclass(frozen=True)
class TrainingSet:
    """Complete rows with a valid log-power target, with their numeric inputs packed into one array column."""

    rows: DataFrame
    design: Design
    n_rows: int
    # Farm-hour keys of the rows excluded from training.
    left_out: DataFrame

    def for_tasks(
        self, subsets: Sequence[Column] = (), *extra_cols: Column | str
    ) -> DataFrame:
        """Select the columns needed for a NumPy pass, with a membership flag for each subset."""
        categorical_cols = (
            col(name).cast("string") for name in self.design.categorical
        )
        flags = array(*subsets).cast("array<boolean>").alias(_SUBSETS)
        return self.rows.select(PACKED, *categorical_cols, POWER, flags, *extra_cols)


@contextmanager
def training_set(
    train: DataFrame,
    settings: ModelSettings = ModelSettings(),
    with_levels: bool = True,
    is_stored: bool = False,
) -> Iterator[TrainingSet]:
    """Yield a training set with the configured rows and inputs, cached so that `train` is read only once.

    Per-group models determine their own category levels, so they pass `with_levels=False`.
    Set `is_stored` if `train` is already in Parquet or cached: each pass then reads it directly, without a second copy.
    """
    numeric, categorical = _get_input_columns(train, settings)
    is_usable = (col(POWER) > -POWER_OFFSET) & Design(numeric).is_complete()
    if settings.inputs.period is not None:
        is_usable &= settings.inputs.period.contains()
    base_cols = dict.fromkeys([*FARM_HOUR, *categorical, POWER])
    flagged_df = train.select(
        *base_cols,
        pack_columns(numeric),
        coalesce(is_usable, lit(False)).alias(_USABLE),
    )
    # Only the keys of excluded rows are needed, so null out their inputs in the cached copy.
    pruned_df = flagged_df.withColumn(PACKED, when(col(_USABLE), col(PACKED)))
    with (
        nullcontext(flagged_df) if is_stored else cached(pruned_df, as_parquet=True)
    ) as df:
        usable_df = with_row_hash(df.filter(_USABLE))
        excluded_df = df.filter(~col(_USABLE)).select(*FARM_HOUR)
        if with_levels:
            design, n_rows = Design.of(
                usable_df, numeric, categorical, settings.max_levels
            )
        else:
            design, n_rows = Design(numeric, categorical), usable_df.count()
        yield TrainingSet(usable_df, design, n_rows, excluded_df)


def log_power(batch: Batch) -> np.ndarray:
    """Return the model target, log(power + POWER_OFFSET)."""
    return np.log(batch[POWER].to_numpy() + POWER_OFFSET)


def get_subset_masks(batch: Batch) -> np.ndarray:
    """Return a boolean membership matrix with one row per subset and one column per record in the batch."""
    flags = (
        pc.list_flatten(batch[_SUBSETS]).fill_null(False).to_numpy(zero_copy_only=False)
    )
    return np.ascontiguousarray(flags.reshape(len(batch), -1).T)


def _get_input_columns(
    train: DataFrame, settings: ModelSettings
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    require_known(settings.categorical, train.columns, "categorical column")
    features = settings.inputs.features(train)
    categorical = tuple(name for name in features if name in settings.categorical)
    numeric = tuple(
        name
        for name in settings.inputs.numeric_features(train)
        if name not in categorical
    )
    unsupported = [name for name in features if name not in (*numeric, *categorical)]
    require(
        not unsupported,
        f"neither numeric nor declared categorical: {', '.join(unsupported)}",
    )
    return numeric, categorical
