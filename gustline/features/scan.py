"""Compute feature columns for many time series in a single ordered pass."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    last,
    max_by,
    sequence,
    when,
)

from gustline.features.arrow_windows import (
    SlidingWindowSpec,
    add_sliding_window_columns,
)
from gustline.names import TIME
from gustline.operators.skew import get_max_group_rows
from gustline.sources.scratch import materialize

# Zero-based row index within the full series. A scan's input must already have this column.
POSITION_COLUMN = "_position"

_SEGMENT_COLUMN = "_segment"

# Keep segments well below a task's capacity so that hash partitioning distributes them evenly.
_SEGMENTS_PER_TASK = 10


class SeriesScan:
    """Batches feature definitions so that they share one shuffle, one sort and one Arrow pass."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.in_order = Window.partitionBy(*keys).orderBy(TIME)
        self._rows = rows
        # Pending definitions, not yet applied to the DataFrame.
        self._columns: dict[str, Column] = {}
        self._slides: list[SlidingWindowSpec] = []

    def define(self, inputs: Collection[str], columns: Mapping[str, Column]) -> None:
        """Add or replace columns with expressions over `inputs`. Expressions may use the `in_order` window."""
        if self._slide_outputs() & {*inputs, *columns} or any(
            spec.column in columns for spec in self._slides
        ):
            self._apply_all()
        elif self._columns.keys() & set(inputs):
            self._apply_columns()
        self._columns.update(columns)

    def slide(self, spec: SlidingWindowSpec) -> None:
        """Add columns computed by a NumPy function over trailing windows."""
        if self._slide_outputs() & {spec.column, *spec.outputs}:
            self._apply_all()
        self._slides.append(spec)

    def transform(self, function: Callable[[DataFrame], DataFrame]) -> None:
        """Apply all pending definitions, then a transformation that must preserve all rows."""
        self._apply_all()
        self._rows = function(self._rows)

    def fill_forward(self, names: Sequence[str]) -> None:
        """Forward-fill nulls with the last non-null value in the series, with unbounded lookback."""
        self.define(names, {name: self._last_value(name) for name in names})

    def result(self) -> DataFrame:
        """Return each input row exactly once, with all definitions applied."""
        self._apply_all()
        return self._rows

    def _last_value(self, name: str) -> Column:
        running_window = self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(name, ignorenulls=True).over(running_window)

    def _slide_outputs(self) -> set[str]:
        return {name for spec in self._slides for name in spec.outputs}

    def _apply_columns(self) -> None:
        if self._columns:
            self._rows, self._columns = self._rows.withColumns(self._columns), {}

    def _apply_all(self) -> None:
        self._apply_columns()
        if self._slides:
            self._rows, self._slides = (
                add_sliding_window_columns(self._rows, self.keys, self._slides),
                [],
            )


class SegmentedScan(SeriesScan):
    """A scan that splits long series into segments so that they can be processed by separate tasks.

    Each segment is prefixed with copies of the preceding `reach` rows, so its own rows have their full lookback.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], reach: int) -> None:
        self._series = list(keys)
        self._reach = reach
        self._segment_rows = max(
            get_max_group_rows(rows.sparkSession) // _SEGMENTS_PER_TASK, reach, 1
        )
        super().__init__(self._segmented(rows), [*keys, _SEGMENT_COLUMN])

    def fill_forward(self, names: Sequence[str]) -> None:
        """Forward-fill nulls, carrying over the last non-null value from earlier segments since gaps can span several."""
        base_df = materialize(self.result())
        last_values_df = base_df.groupBy(*self.keys).agg(
            *(
                max_by(name, when(col(name).isNotNull(), col(POSITION_COLUMN))).alias(
                    name
                )
                for name in names
            )
        )
        preceding_window = (
            Window.partitionBy(*self._series)
            .orderBy(_SEGMENT_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = last_values_df.select(
            *self.keys,
            *(
                last(name, True).over(preceding_window).alias(f"_{name}_in")
                for name in names
            ),
        )
        fill_exprs = {
            name: coalesce(self._last_value(name), f"_{name}_in") for name in names
        }
        self._rows = self._segmented(
            base_df.join(carryover_df, self.keys)
            .withColumns(fill_exprs)
            .select(*base_df.columns)
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(col(POSITION_COLUMN) >= col(_SEGMENT_COLUMN) * self._segment_rows)
        )

    def _segmented(self, rows: DataFrame) -> DataFrame:
        first_segment, last_segment = (
            floor((col(POSITION_COLUMN) + offset) / self._segment_rows)
            for offset in (0, self._reach)
        )
        return rows.withColumn(
            _SEGMENT_COLUMN, explode(sequence(first_segment, last_segment))
        )
