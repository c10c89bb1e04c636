"""Streaming jobs that process raw forecast and meter records."""

from abc import abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when

from gustline.functions.times import timestamp
from gustline.models.store import ModelStore
from gustline.names import FARM, FARM_HOUR, LEAD, MEASURES, SITE, SITE_HOUR, TIME
from gustline.operators.forecasts import (
    FORECAST_KEY,
    parse_valid_forecast_lines,
    parse_valid_meter_lines,
    with_power,
)
from gustline.operators.panel import Panel
from gustline.operators.quality import forecast_faults, meter_faults
from gustline.operators.reduction import freshest, reduce_forecasts
from gustline.operators.selection import select_predict_rows
from gustline.plans import chain
from gustline.plans.modelling import score_hours
from gustline.plans.updates import upsert_lines
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources.scratch import materialized
from gustline.sources.table import PartitionSpec
from gustline.streaming.job import StreamJob, recompute_affected_keys

# Column holding the first hour for which a farm's predictions must be recomputed.
_SINCE = "_since"


class FreshestForecasts(StreamJob):
    """Maintains the `freshest` table: the shortest-lead forecast with a non-null speed for each farm and hour.

    All current forecasts are also stored, because a revision can retract the freshest one and require a fallback.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, input_folder, output_folder, settings)
        self.forecasts = self.table("forecasts", FORECAST_KEY, settings.storage.by_time)
        self.output = self.table("freshest", FARM_HOUR, settings.storage.by_time)

    def source(self) -> DataFrame:
        return parse_valid_forecast_lines(self.arriving("wind_forecasts"))

    def process(self, batch: DataFrame) -> None:
        upsert_lines(self.forecasts, batch)
        recompute_affected_keys(self.output, batch, [self.forecasts], self._freshest)

    def _freshest(self, forecasts: DataFrame) -> DataFrame:
        return freshest(
            forecasts.select(*FARM_HOUR, LEAD, *MEASURES, "line_id"),
            self.settings.reduction,
        )


class _ForecastAndMeterStream(StreamJob):
    """Upserts valid records into `forecasts` and `readings`, and appends invalid ones to `quarantine`.

    The inputs are unioned into one stream so that they can arrive in either order and share a checkpoint.
    """

    def open_line_tables(self, partitioning: Sequence[PartitionSpec]) -> None:
        """Initialise the three tables. `partitioning` should match how forecasts and readings are looked up."""
        self.forecasts = self.table("forecasts", FORECAST_KEY, partitioning)
        self.readings = self.table("readings", SITE_HOUR, partitioning)
        self.quarantine = self.table(
            "quarantine", ("source_table", "row_id"), self.settings.storage.by_site
        )

    @abstractmethod
    def update(self, forecasts: DataFrame, readings: DataFrame) -> None:
        """Update the output after the batch's valid records have been upserted."""

    def source(self) -> DataFrame:
        forecasts = self.arriving("wind_forecasts").withColumn("is_forecast", lit(True))
        readings = self.arriving("power_wide").withColumn("is_forecast", lit(False))
        return forecasts.unionByName(readings, allowMissingColumns=True)

    def process(self, batch: DataFrame) -> None:
        forecast_lines = batch.filter("is_forecast")
        meter_lines = batch.filter("NOT is_forecast")
        forecasts = parse_valid_forecast_lines(forecast_lines, self.settings.period)
        readings = parse_valid_meter_lines(meter_lines, self.settings.period)
        run_concurrently(
            self.spark,
            lambda: upsert_lines(self.forecasts, forecasts),
            lambda: upsert_lines(self.readings, readings),
            lambda: self.quarantine.add_new(
                forecast_faults(forecast_lines).union(meter_faults(meter_lines))
            ),
        )
        self.update(forecasts, readings)


class MergedData(_ForecastAndMeterStream):
    """Maintains the `merged` table. A late or corrected meter record updates all forecasts for its site and hour."""

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, input_folder, output_folder, settings)
        self.open_line_tables(settings.storage.by_time)
        self.output = self.table("merged", SITE_HOUR, settings.storage.by_time)

    def update(self, forecasts: DataFrame, readings: DataFrame) -> None:
        affected_keys = forecasts.select(*SITE_HOUR).union(readings.select(*SITE_HOUR))
        merge = partial(with_power, by_time=True)
        recompute_affected_keys(
            self.output,
            affected_keys,
            [self.forecasts, self.readings],
            merge,
            rebalance=False,
        )


class LivePredictions(_ForecastAndMeterStream):
    """Maintains the `predictions` table using a saved model, which is loaded once and never refitted.

    Each batch updates only the affected hours in the `reduced` table. Any record can shift its farm's clipping
    bounds, so each affected farm's reduced history is clipped again. If a column's range (tracked in `ranges`)
    changes, all of the farm's predictions are recomputed; otherwise, only those from its first affected hour onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        model_folder: str,
        output_folder: str,
        settings: Settings = Settings(),
        model: str = "power",
    ) -> None:
        super().__init__(spark, input_folder, output_folder, settings)
        chain.resolve_feature_columns(spark, settings)
        self.model = ModelStore(spark, model_folder).load(model).model
        self.open_line_tables(settings.storage.history())
        # Strategies that do more than select a forecast may depend on other hours, so they recompute the whole site.
        self._is_hourly = settings.reduction.only_picks
        self.reduced = self.table(
            "reduced",
            SITE_HOUR if self._is_hourly else [SITE],
            settings.storage.history(),
        )
        self.ranges = self.table("ranges", FARM, settings.storage.by_site)
        self.output = self.table("predictions", FARM_HOUR, settings.storage.history())

    def update(self, forecasts: DataFrame, readings: DataFrame) -> None:
        affected_keys = forecasts.select(*SITE_HOUR).union(readings.select(*SITE_HOUR))
        recompute_affected_keys(
            self.reduced, affected_keys, [self.forecasts, self.readings], self._reduce
        )
        affected_hours = self._touched_hours(forecasts, readings)
        with (
            materialized(
                affected_hours.groupBy(*FARM).agg(F.min(TIME).alias(_SINCE))
            ) as farms,
            materialized(self._clipped(farms)) as clipped,
            materialized(self._with_ranges(farms, clipped)) as stale_farms,
            materialized(
                self._predictions(clipped.join(stale_farms.drop("ranges"), list(FARM)))
            ) as predictions,
            materialized(self._replaced_hours(predictions, stale_farms)) as keys,
        ):
            self.output.replace(predictions, keys)
            self.ranges.replace(stale_farms.drop(_SINCE), stale_farms)

    def _touched_hours(self, forecasts: DataFrame, readings: DataFrame) -> DataFrame:
        """Return the affected farm-hour keys. Until a batch has completed, return all keys without a lookup."""
        if not self.ranges.exists():
            return self.forecasts.read().select(*FARM_HOUR)
        matched_forecasts = self.forecasts.lookup(readings.select(*SITE_HOUR))
        return forecasts.select(*FARM_HOUR).union(matched_forecasts.select(*FARM_HOUR))

    def _reduce(self, forecasts: DataFrame, readings: DataFrame) -> DataFrame:
        return reduce_forecasts(
            with_power(forecasts, readings), self.settings.reduction
        )

    def _clipped(self, farms: DataFrame) -> DataFrame:
        history = Panel.within(
            self.reduced.lookup(farms.select(*FARM)), self.settings.period
        )
        return chain.clip_for_features(history, self.settings).rows

    def _with_ranges(self, farms: DataFrame, clipped: DataFrame) -> DataFrame:
        """Add each farm's column ranges, and reset `_since` to the period start if it needs a full recompute.

        While a farm's min and max values are unchanged, so are the clipped values of its unaffected hours.
        """
        range_exprs = (
            agg(name)
            for name in clipped.columns
            if name not in FARM_HOUR
            for agg in (F.min, F.max)
        )
        ranges = clipped.groupBy(*FARM).agg(
            to_json(struct(*range_exprs)).alias("ranges")
        )
        stale_farms = farms.join(ranges, list(FARM), "left")
        period_start = timestamp(self.settings.period.first)
        if not (self._is_hourly and self.ranges.exists()):
            return stale_farms.withColumn(_SINCE, period_start)
        joined = stale_farms.join(
            self.ranges.near(farms).withColumnRenamed("ranges", "before"),
            list(FARM),
            "left",
        )
        recompute_from = when(col("ranges") == col("before"), col(_SINCE)).otherwise(
            period_start
        )
        return joined.withColumn(_SINCE, recompute_from).drop("before")

    def _predictions(self, clipped: DataFrame) -> DataFrame:
        is_stale = col(TIME) >= col(_SINCE)
        spec = self.settings.features
        panel = Panel.within(clipped, self.settings.period).with_positions("_place")
        is_needed = col("_place") >= col("_n_before") - max(spec.reach, spec.warmup)
        trimmed = panel.with_aggregates({"_n_before": count_if(~is_stale)}).transform(
            lambda df: df.filter(is_needed)
        )
        features = chain.build_features_from_clipped(trimmed, self.settings).filter(
            is_stale
        )
        return score_hours(
            select_predict_rows(features, self.settings.split), self.model
        ).drop("scored")

    def _replaced_hours(
        self, predictions: DataFrame, stale_farms: DataFrame
    ) -> DataFrame:
        """Return the farm-hour keys to overwrite, including existing predictions that may need to be deleted."""
        if not self.output.exists():
            return predictions.select(*FARM_HOUR)
        existing = (
            self.output.near(stale_farms)
            .join(stale_farms, list(FARM))
            .filter(col(TIME) >= col(_SINCE))
        )
        return predictions.select(*FARM_HOUR).union(existing.select(*FARM_HOUR))
