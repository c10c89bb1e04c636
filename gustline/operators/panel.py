"""Panel data: multiple time series, split into short and long series to handle skew.

Most operations run per series. They are cheapest when each series fits in one task, because deduplication,
clipping and all features can then share a single shuffle. That is only safe for series known to be short,
so each panel operator has a second, equivalent plan that distributes a series across many tasks.
Only long series use the more expensive plan, and it is never built for a panel that has none.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    lag,
    month,
    when,
    year,
    zeroifnull,
)

from gustline.functions.times import Period
from gustline.names import FARM, TIME
from gustline.operators.skew import (
    join_groups,
    get_max_group_rows,
    split_by_groups,
    estimate_num_partitions,
)
from gustline.sources.scratch import checkpoint, materialize

Step = Callable[[DataFrame], DataFrame]

_MONTH = "_month"
_BEFORE = "_before"
_SIZE = "_size"
_PREVIOUS = "_previous"


def deduplicate_hours(df: DataFrame, keys: Sequence[str] = FARM) -> DataFrame:
    """Keep one row per key and hour, assuming duplicates are identical. Deduplicates map-side before the shuffle."""
    return df.dropDuplicates([*keys, TIME])


@dataclass(frozen=True)
class Panel:
    """A collection of time series identified by `keys`. Each series is entirely in either `short` or `long`."""

    keys: tuple[str, ...]
    # `short` holds the series known to fit in one task and `long` holds the rest. Either can be None, but not both.
    short: DataFrame | None = None
    long: DataFrame | None = None

    @classmethod
    def bounded(
        cls, df: DataFrame, max_hours: int, keys: Sequence[str] = FARM
    ) -> "Panel":
        """Create a panel from series known to have at most `max_hours` hours."""
        if max_hours <= get_max_group_rows(df.sparkSession):
            return cls(tuple(keys), short=df)
        return cls(tuple(keys), long=df)

    @classmethod
    def within(
        cls, df: DataFrame, period: Period, keys: Sequence[str] = FARM
    ) -> "Panel":
        """Create a panel from hourly rows in a period, whose length bounds each series without scanning the data."""
        return cls.bounded(df, period.hours, keys)

    @classmethod
    def measured(cls, df: DataFrame, keys: Sequence[str] = FARM) -> "Panel":
        """Create a panel from series of unknown length. Triggers a small job that reads only the key columns."""
        short, n_short_rows, long = _split_by_series_size(df, keys)
        partitioned_df = short.repartition(
            estimate_num_partitions(df.sparkSession, n_short_rows), *keys
        )
        return cls(tuple(keys), partitioned_df, long).with_long_stored()

    @classmethod
    def distinct(cls, df: DataFrame, keys: Sequence[str] = FARM) -> "Panel":
        """Create a panel from series of unknown length, treating rows with the same key and hour as duplicates."""
        short, n_short_rows, long = _split_by_series_size(df, keys)
        if long is not None:
            # Reclassify series as short if they fit in one task after deduplication.
            new_short, n_new_rows, long = _split_by_series_size(
                materialize(deduplicate_hours(long, keys)), keys
            )
            short = short.union(new_short)
            n_short_rows = n_short_rows + n_new_rows
        panel = cls(
            tuple(keys),
            short.repartition(
                estimate_num_partitions(df.sparkSession, n_short_rows), *keys
            ),
            long,
        )
        lagged_df = panel.short.withColumn(_PREVIOUS, lag(TIME).over(panel.in_order))
        return replace(
            panel,
            short=lagged_df.filter(~col(TIME).eqNullSafe(col(_PREVIOUS))).drop(
                _PREVIOUS
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """The union of the short and long series."""
        if self.long is None:
            return self.short
        return self.long if self.short is None else self.short.unionByName(self.long)

    @property
    def in_order(self) -> WindowSpec:
        """A window over each short series, ordered by time."""
        return Window.partitionBy(*self.keys).orderBy(TIME)

    @property
    def whole(self) -> WindowSpec:
        """An unbounded window over each short series. It keeps the ordering of `in_order` so they share one sort."""
        return self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def by_length(self, short_fn: Step, long_fn: Step) -> "Panel":
        """Apply equivalent transformations to the short and long series. Neither may add hours."""
        short = None if self.short is None else short_fn(self.short)
        return replace(
            self, short=short, long=None if self.long is None else long_fn(self.long)
        )

    def transform(self, step: Step) -> "Panel":
        """Apply a transformation to all series. It must treat each series independently and must not add hours."""
        return self.by_length(step, step)

    def subdivided(self, key: str) -> "Panel":
        """Return the same rows with `key` added to the series keys."""
        return replace(self, keys=(*self.keys, key))

    def with_long_stored(self) -> "Panel":
        """Materialize the long series, since their plans scan them several times."""
        return self.by_length(lambda df: df, materialize)

    def with_aggregates(self, aggregates: Mapping[str, Column]) -> "Panel":
        """Add per-series aggregates to every row."""

        def aggregate_via_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: aggregate.over(self.whole)
                    for name, aggregate in aggregates.items()
                }
            )

        def aggregate_via_join(df: DataFrame) -> DataFrame:
            agg_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
            per_series = checkpoint(
                df.groupBy(*self.keys).agg(count("*").alias(_SIZE), *agg_cols)
            )
            return join_groups(df, per_series, self.keys, _SIZE).select(
                *df.columns, *aggregates
            )

        return self.by_length(aggregate_via_window, aggregate_via_join)

    def with_positions(self, name: str) -> "Panel":
        """Add a zero-based dense rank by time within each series. Rows with the same hour share a rank."""

        def rank_via_window(df: DataFrame) -> DataFrame:
            return df.withColumn(
                name, dense_rank().over(self.in_order).cast("bigint") - 1
            )

        def rank_via_monthly_offsets(df: DataFrame) -> DataFrame:
            month_keys = [*self.keys, _MONTH]
            bucketed_df = df.withColumn(_MONTH, year(TIME) * 12 + month(TIME))
            month_sizes = bucketed_df.groupBy(*month_keys).agg(
                count_distinct(TIME).alias(_SIZE)
            )
            offset = F.sum(_SIZE).over(
                Window.partitionBy(*self.keys).orderBy(_MONTH)
            ) - col(_SIZE)
            position = (
                col(_BEFORE)
                + dense_rank().over(Window.partitionBy(*month_keys).orderBy(TIME))
                - 1
            )
            joined_df = bucketed_df.join(
                month_sizes.select(*month_keys, offset.alias(_BEFORE)), month_keys
            )
            return joined_df.select(*df.columns, position.alias(name))

        return self.by_length(rank_via_window, rank_via_monthly_offsets)


def _split_by_series_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int, DataFrame | None]:
    """Return the rows of series that fit in one task, their count, and the remaining rows (None if there are none)."""
    sizes = df.groupBy(*keys).agg(count("*").alias(_SIZE))
    is_short = col(_SIZE) <= get_max_group_rows(df.sparkSession)
    n_short_rows, n_long_series = sizes.agg(
        zeroifnull(F.sum(when(is_short, col(_SIZE)))), count_if(~is_short)
    ).first()
    if not n_long_series:
        return df, n_short_rows, None
    short, long = split_by_groups(df, sizes.filter(~is_short), keys, _SIZE)
    return short, n_short_rows, long
