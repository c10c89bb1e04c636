"""Features computed from the preceding rows of a series. Offsets are in rows, not hours, and there is no lookahead."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    lag,
    last,
    try_divide,
    when,
    zeroifnull,
)

from gustline.errors import require
from gustline.features.arrow_windows import SlidingWindowSpec
from gustline.features.base import FEATURE_KINDS, ColumnFeature, Feature
from gustline.features.scan import POSITION_COLUMN, SeriesScan
from gustline.functions import sliding
from gustline.functions.numeric import total
from gustline.functions.wavelets import compute_latest_components
from gustline.names import TIME
from gustline.registry import Registry

# Spark re-aggregates a sliding frame for every row. For longer frames, an Arrow UDF is cheaper.
MAX_SPARK_FRAME_ROWS = 32

# Exponential smoothing ignores values whose weight, relative to the latest value, is below this threshold.
NEGLIGIBLE_WEIGHT = 1e-60


@dataclass(frozen=True)
class WindowReducer:
    """A window aggregation: its NumPy implementation and, if an efficient one exists, its Spark equivalent."""

    slide: sliding.SlidingFunction
    aggregate: Callable[[Column], Column] | None = None


WINDOW_REDUCERS: Registry[WindowReducer] = Registry(
    "window reducer",
    {
        "mean": WindowReducer(sliding.sliding_mean, avg),
        "sum": WindowReducer(sliding.sliding_sum, F.sum),
        "min": WindowReducer(sliding.sliding_min, F.min),
        "max": WindowReducer(sliding.sliding_max, F.max),
        "med": WindowReducer(sliding.sliding_median),
        "std": WindowReducer(sliding.sliding_std),
    },
)


@dataclass(frozen=True)
class _SingleColumnFeature(Feature):
    column: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column,)


@FEATURE_KINDS.register("lags")
@dataclass(frozen=True)
class Lags(_SingleColumnFeature, ColumnFeature):
    """Lagged values at the given row offsets, named `<column>_l<offset>`."""

    offsets: tuple[int, ...]

    def __post_init__(self) -> None:
        require(
            self.offsets and min(self.offsets) >= 1,
            f"the lags of {self.column} need offsets from 1",
        )

    @property
    def outputs(self) -> tuple[str, ...]:
        return tuple(f"{self.column}_l{offset}" for offset in self.offsets)

    @property
    def reach(self) -> int:
        return max(self.offsets)

    def expressions(self, window: WindowSpec) -> list[Column]:
        return [lag(self.column, offset).over(window) for offset in self.offsets]


@FEATURE_KINDS.register("lag_differences")
@dataclass(frozen=True)
class LagDifferences(Lags):
    """Differences between the current and lagged values, named `<column>_ld<offset>`."""

    @property
    def outputs(self) -> tuple[str, ...]:
        return tuple(f"{self.column}_ld{offset}" for offset in self.offsets)

    def expressions(self, window: WindowSpec) -> list[Column]:
        return [col(self.column) - lagged for lagged in super().expressions(window)]


@FEATURE_KINDS.register("difference")
@dataclass(frozen=True)
class Difference(_SingleColumnFeature, ColumnFeature):
    """A backward finite difference that estimates a derivative, named `<column>_d<order>s<step>`."""

    order: int
    step: int = 1

    def __post_init__(self) -> None:
        require(
            min(self.order, self.step) >= 1,
            f"a difference of {self.column} needs an order and a step from 1",
        )

    @property
    def outputs(self) -> tuple[str, ...]:
        return (f"{self.column}_d{self.order}s{self.step}",)

    @property
    def reach(self) -> int:
        return self.order * self.step

    def expressions(self, window: WindowSpec) -> list[Column]:
        lagged_terms = (
            lag(self.column, k * self.step).over(window)
            * ((-1.0) ** k * math.comb(self.order, k))
            for k in range(1, self.order + 1)
        )
        return [total(col(self.column), *lagged_terms) / float(self.step**self.order)]


@FEATURE_KINDS.register("rolling")
@dataclass(frozen=True)
class Rolling(_SingleColumnFeature):
    """A rolling aggregate over `length` rows ending `shift` rows back; null if any value in the window is missing.

    The output is named `<column>_<reducer><length>`, or `<column>_rol<shift>a<length>` if shifted. Setting
    `suffix` overrides the name with `<column>_<suffix>`.
    """

    reducer: str
    length: int
    shift: int = 0
    suffix: str | None = None

    def __post_init__(self) -> None:
        WINDOW_REDUCERS.check(self.reducer)
        require(
            self.length >= 1 and self.shift >= 0,
            f"a window over {self.column} needs rows and can't look ahead",
        )

    @property
    def outputs(self) -> tuple[str, ...]:
        kind = f"rol{self.shift}a" if self.shift else self.reducer
        return (f"{self.column}_{self.suffix or kind + str(self.length)}",)

    @property
    def reach(self) -> int:
        return self.shift + self.length - 1

    @property
    def warmup(self) -> int:
        return self.shift + self.length

    def add_to(self, scan: SeriesScan) -> None:
        reducer = WINDOW_REDUCERS[self.reducer]
        if reducer.aggregate is None or self.length > MAX_SPARK_FRAME_ROWS:
            scan.slide(
                SlidingWindowSpec(
                    self.column, self.outputs, reducer.slide, self.length, self.shift
                )
            )
            return
        value = col(self.column).cast("double")
        frame = scan.in_order.rowsBetween(-self.reach, -self.shift)
        result = when(
            count(value).over(frame) == self.length,
            reducer.aggregate(value).over(frame),
        )
        scan.define(self.inputs, {self.outputs[0]: result})


@dataclass(frozen=True)
class _Decomposition(_SingleColumnFeature):
    components: int

    def __post_init__(self) -> None:
        require(
            self.components >= 2,
            f"{self.column} can't be split into fewer than two components",
        )

    @property
    def outputs(self) -> tuple[str, ...]:
        return tuple(
            f"{self.column}_decomp_{index}" for index in range(self.components)
        )


@FEATURE_KINDS.register("bands")
@dataclass(frozen=True)
class Bands(_Decomposition, ColumnFeature):
    """Additive decomposition into fixed bands, high to low frequency, by differencing 1, 2, 4, ... row moving averages."""

    @property
    def reach(self) -> int:
        return 2 ** (self.components - 1) - 1

    def expressions(self, window: WindowSpec) -> list[Column]:
        means = [
            avg(self.column).over(window.rowsBetween(1 - 2**level, 0))
            for level in range(1, self.components)
        ]
        bands = [
            *(fast - slow for fast, slow in pairwise([col(self.column), *means])),
            means[-1],
        ]
        is_full = (
            count(self.column).over(window.rowsBetween(-self.reach, 0))
            == self.reach + 1
        )
        return [when(is_full, band) for band in bands]


@FEATURE_KINDS.register("wavelets")
@dataclass(frozen=True)
class Wavelets(_Decomposition):
    """Additive decomposition into bands, low to high frequency, adapted to the spectrum of the last `length` rows."""

    length: int

    def __post_init__(self) -> None:
        super().__post_init__()
        require(
            self.length >= 2 * self.components + 2,
            f"{self.length} rows can't show {self.components} bands",
        )

    @property
    def reach(self) -> int:
        return self.length - 1

    def add_to(self, scan: SeriesScan) -> None:
        decompose = partial(compute_latest_components, components=self.components)
        scan.slide(SlidingWindowSpec(self.column, self.outputs, decompose, self.length))


@FEATURE_KINDS.register("smooth")
@dataclass(frozen=True)
class Smooth(Feature):
    """Exponentially weighted moving averages (EWMA), written to `<column>_smth` or in place.

    A value k rows back has weight (1 - factor)^k. Null rows count toward the decay and are forward-filled.

    The recurrence is rewritten as running sums, which Spark computes in O(1) per row: new weights grow
    instead of old weights decaying. Weights reset to 1 at the start of each block of rows to avoid overflow.
    """

    columns: tuple[str, ...]
    factor: float
    in_place: bool = False

    def __post_init__(self) -> None:
        require(0 < self.factor < 1, "a smoothing factor lies between 0 and 1")

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.columns

    @property
    def outputs(self) -> tuple[str, ...]:
        return (
            self.columns
            if self.in_place
            else tuple(f"{name}_smth" for name in self.columns)
        )

    @property
    def reach(self) -> int:
        return 2 * self._block_rows

    @property
    def warmup(self) -> int:
        return 0

    @property
    def _block_rows(self) -> int:
        return math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log1p(-self.factor))

    def add_to(self, scan: SeriesScan) -> None:
        scan.transform(lambda df: self._means_at_values(df, scan))
        scan.fill_forward(self.outputs)

    def _means_at_values(self, df: DataFrame, scan: SeriesScan) -> DataFrame:
        block_rows = self._block_rows
        growth_rate = -math.log1p(-self.factor)
        offset = col(POSITION_COLUMN) % block_rows
        weight = col("_weight")
        terms = {f"_{name}_sum": col(name) * weight for name in self.columns}
        terms |= {
            f"_{name}_weight": when(col(name).isNotNull(), weight)
            for name in self.columns
        }

        block_window = (
            Window.partitionBy(*scan.keys, "_block")
            .orderBy(TIME)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        blocks_df = df.withColumns(
            {
                "_block": floor(col(POSITION_COLUMN) / block_rows),
                "_weight": exp(offset * growth_rate),
            }
        )
        cumsum_df = blocks_df.withColumns(
            {
                name: F.sum(zeroifnull(term)).over(block_window)
                for name, term in terms.items()
            }
        )

        def add_previous_block(name: str) -> Column:
            block_total = when(offset == block_rows - 1, col(name))
            previous_total = last(block_total, True).over(
                scan.in_order.rowsBetween(Window.unboundedPreceding, -1)
            )
            return col(name) + zeroifnull(previous_total) * math.exp(
                -growth_rate * block_rows
            )

        def compute_ewma(name: str) -> Column:
            ratio = try_divide(
                add_previous_block(f"_{name}_sum"),
                add_previous_block(f"_{name}_weight"),
            )
            return when(col(name).isNotNull(), ratio)

        means = dict(zip(self.outputs, map(compute_ewma, self.columns), strict=True))
        return cumsum_df.withColumns(means).drop("_block", "_weight", *terms)
