"""A streaming job that incrementally updates hourly time series features, including for late-arriving data."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, greatest, least, lit, sequence

from gustline.errors import require
from gustline.features import Smooth, build_features
from gustline.functions.times import add_hours
from gustline.names import FARM, FARM_HOUR, SITE, TIME
from gustline.operators.panel import Panel, deduplicate_hours
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources import schemas
from gustline.sources.scratch import materialized
from gustline.streaming.job import StreamJob

# Factor by which a farm's search window grows whenever gaps in the series leave it with too few rows.
_WINDOW_GROWTH_FACTOR = 16


class SeriesFeatures(StreamJob):
    """Maintains the `hours` table and a `features` table computed from unclipped hours using the configured spec.

    A new hour affects a bounded number of following rows, which in turn depend on a bounded number of preceding rows.
    Each batch therefore reads and recomputes only each farm's range of new hours, plus that margin on both sides.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, input_folder, output_folder, settings)
        self._spec = settings.features
        self._spec.output_columns(schemas.HOURS.names)
        is_bounded = not any(
            isinstance(feature, Smooth) for feature in self._spec.features
        )
        require(
            is_bounded,
            "a stream can't keep smoothing current: a late hour may change all rows after it",
        )
        self._margin = max(self._spec.reach, self._spec.warmup)
        self.hours = self.table("hours", FARM_HOUR, settings.storage.history())
        self.extents = self.table("extents", FARM, settings.storage.by_site)
        self.output = self.table("features", FARM_HOUR, settings.storage.history())

    def source(self) -> DataFrame:
        return self.arriving("farm_hours")

    def process(self, batch_df: DataFrame) -> None:
        with ExitStack() as stack:
            batch_ranges_df = batch_df.groupBy(*FARM).agg(
                F.min(TIME).alias("_first_new"), F.max(TIME).alias("_last_new")
            )
            ranges_df = stack.enter_context(
                materialized(self._with_extents(batch_ranges_df))
            )
            run_concurrently(
                self.spark,
                lambda: self.hours.add_new(deduplicate_hours(batch_df)),
                lambda: self.extents.replace(
                    ranges_df.select(*FARM, "first_at", "last_at"), ranges_df
                ),
            )
            if not self.output.exists():
                self.output.replace(
                    build_features(Panel.measured(self.hours.read()), self._spec)
                )
            elif not ranges_df.isEmpty():
                segments_df = stack.enter_context(
                    materialized(self._stretches(self._surroundings(ranges_df, stack)))
                )
                # Each segment either starts at the beginning of its series or has a full margin to discard as warm-up.
                features_df = build_features(Panel.measured(segments_df), self._spec)
                self.output.replace(
                    features_df.filter("_is_affected").drop("_is_affected")
                )

    def _with_extents(self, ranges_df: DataFrame) -> DataFrame:
        """Add each farm's earliest and latest hour so far, which bound the search for surrounding rows."""
        if not self.extents.exists():
            return ranges_df.withColumns(
                {"first_at": col("_first_new"), "last_at": col("_last_new")}
            )
        joined_df = ranges_df.join(self.extents.near(ranges_df), list(FARM), "left")
        bounds = {
            "first_at": least("first_at", "_first_new"),
            "last_at": greatest("last_at", "_last_new"),
        }
        return joined_df.withColumns(bounds)

    def _surroundings(self, ranges_df: DataFrame, stack: ExitStack) -> DataFrame:
        """Read the stored hours in a window around each time range, widening it only for farms with too few rows."""
        hour = col(TIME)
        padding_hours = 2 * self._margin
        complete_dfs = []
        while not ranges_df.isEmpty():
            start = greatest(
                add_hours(col("_first_new"), lit(-padding_hours)), "first_at"
            )
            end = least(add_hours(col("_last_new"), lit(padding_hours)), "last_at")
            days_df = ranges_df.select(
                SITE,
                explode(sequence(start.cast("date"), end.cast("date"))).alias(TIME),
            )
            in_window_df = (
                self.hours.near(days_df)
                .join(ranges_df, list(FARM))
                .filter(hour.between(start, end))
            )
            hours_df = stack.enter_context(materialized(in_window_df))
            counts_df = hours_df.groupBy(*ranges_df.columns).agg(
                count_if(hour < col("_first_new")).alias("_before"),
                count_if(hour > col("_last_new")).alias("_after"),
            )
            needs_earlier_rows = (col("_before") < self._margin) & (
                start > col("first_at")
            )
            needs_later_rows = (col("_after") < self._margin) & (end < col("last_at"))
            incomplete_ranges_df = counts_df.filter(
                needs_earlier_rows | needs_later_rows
            ).select(*ranges_df.columns)
            ranges_df = stack.enter_context(materialized(incomplete_ranges_df))
            padding_hours = _WINDOW_GROWTH_FACTOR * padding_hours
            complete_dfs.append(hours_df.join(ranges_df, list(FARM), "left_anti"))
        return reduce(DataFrame.union, complete_dfs)

    def _stretches(self, df: DataFrame) -> DataFrame:
        hour = col(TIME)
        preceding_df = self._nearest(df.filter(hour < col("_first_new")), hour.desc())
        following_df = self._nearest(df.filter(hour > col("_last_new")), hour.asc())
        segments_df = preceding_df.union(
            df.filter(hour.between(col("_first_new"), col("_last_new")))
        ).union(following_df)
        return segments_df.select(
            *schemas.HOURS.names, (hour >= col("_first_new")).alias("_is_affected")
        )

    def _nearest(self, df: DataFrame, sort_order: Column) -> DataFrame:
        """Return each farm's first `_margin` rows in sort order. Spark applies the limit per task before shuffling."""
        row_number = F.row_number().over(Window.partitionBy(*FARM).orderBy(sort_order))
        return (
            df.withColumn("_place", row_number)
            .filter(col("_place") <= self._margin)
            .drop("_place")
        )
