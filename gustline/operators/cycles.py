"""Align historical data with the test period, which cycles between metered hours and unmetered (blind) windows.

No forecasts are issued for a blind window once it has started, so its later hours have only long lead times.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    row_number,
    when,
)

from gustline.errors import require
from gustline.functions.numeric import total
from gustline.functions.times import Period, hours_between, timestamp
from gustline.names import FARM, FARM_HOUR, FORECASTS_PER_HOUR, LEAD, MEASURES, TIME
from gustline.operators.panel import Panel

CYCLE_POSITION = "cycle_position"


@dataclass(frozen=True)
class Cycle:
    """Cycle layout. Defaults to 36 metered hours followed by 48 blind hours, with a forecast run every 12 hours."""

    metered_hours: int = 36
    blind_hours: int = 48
    hours_between_runs: int = 12
    # First valid hour of each of the three runs missing from the end of the historical data.
    padding_from: tuple[datetime, ...] = (
        datetime(2012, 6, 23, 13),
        datetime(2012, 6, 24, 1),
        datetime(2012, 6, 24, 13),
    )

    def __post_init__(self) -> None:
        require(self.metered_hours >= 0, "metered_hours can't be negative")
        require(
            min(self.blind_hours, self.hours_between_runs) > 0,
            "blind_hours and hours_between_runs start at 1",
        )

    @property
    def hours(self) -> int:
        """The length of one cycle in hours."""
        return self.metered_hours + self.blind_hours


def simulate_forecast_gaps(
    forecasts: DataFrame, period: Period, cycle: Cycle = Cycle()
) -> DataFrame:
    """Drop the forecasts in a period that would be unavailable during simulated blind windows.

    Each farm's hours are numbered consecutively and split into cycles; hours with no forecast are not counted.
    """
    indexed_df = Panel.within(forecasts, period).with_positions(CYCLE_POSITION).rows
    position = col(CYCLE_POSITION)
    runs_missed = floor((position - cycle.metered_hours) / cycle.hours_between_runs)
    cycles_df = indexed_df.withColumn(
        CYCLE_POSITION, (position % cycle.hours).cast("int")
    )
    return cycles_df.filter(col(LEAD) > runs_missed * cycle.hours_between_runs)


def build_tail_padding(
    forecasts: DataFrame, cutoffs: Sequence[datetime] = Cycle.padding_from
) -> DataFrame:
    """Build zero-filled placeholders for the runs missing from the end of the history, numbered from 1 in `pad`.

    Each placeholder run covers a farm's hours from its cutoff onward, a few dozen hours at the end of a period.
    """
    tail_df = (
        forecasts.filter(col(TIME) >= timestamp(min(cutoffs)))
        .select(*FARM_HOUR)
        .distinct()
    )
    runs = array(
        *(
            when(col(TIME) >= timestamp(cutoff), pad)
            for pad, cutoff in enumerate(cutoffs, 1)
        )
    )
    lead = row_number().over(Window.partitionBy(*FARM, "pad").orderBy(TIME))
    zeros = (lit(0.0).alias(measure) for measure in MEASURES)
    return tail_df.withColumn("pad", explode(array_compact(runs))).select(
        *FARM_HOUR, lead.alias(LEAD), *zeros, "pad"
    )


def build_cycle_report(
    forecasts: DataFrame, cycle: Cycle = Cycle(), padded: bool = False
) -> DataFrame:
    """Count each farm's hours with too few, too many or no forecasts, and check whether forecasts fill whole cycles.

    Distinct lead times are counted with a bitmask, so the input does not need to be deduplicated first.
    With `padded`, the rows that `build_tail_padding` would add are counted as forecasts.
    """
    n_leads = bit_count(bit_or(expr(f"shiftleft(1L, {LEAD})")))
    per_hour = forecasts.groupBy(*FARM_HOUR).agg(n_leads.alias("n_leads"))
    padding_counts = [
        count_if(col(TIME) >= timestamp(cutoff))
        for cutoff in cycle.padding_from
        if padded
    ]
    per_farm = per_hour.groupBy(*FARM).agg(
        total(F.sum("n_leads"), *padding_counts).alias("n_forecasts"),
        count("*").alias("n_hours"),
        count_if(col("n_leads") < FORECASTS_PER_HOUR).alias("n_short_hours"),
        count_if(col("n_leads") > FORECASTS_PER_HOUR).alias("n_extra_hours"),
        (hours_between(F.min(TIME), F.max(TIME)) + 1 - count("*")).alias(
            "n_absent_hours"
        ),
    )
    remainder = (col("n_forecasts") % (cycle.hours * FORECASTS_PER_HOUR)).cast("int")
    return per_farm.withColumns(
        {"remainder": remainder, "whole_cycles": remainder == 0}
    )
