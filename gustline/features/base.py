"""Base classes and registry for feature types."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, WindowSpec

from gustline.features.scan import SeriesScan
from gustline.registry import Registry


class Feature(ABC):
    """One entry in a feature specification. Subclasses are frozen dataclasses of plain values."""

    @property
    @abstractmethod
    def inputs(self) -> tuple[str, ...]:
        """The columns this feature reads."""

    @property
    @abstractmethod
    def outputs(self) -> tuple[str, ...]:
        """The columns this feature adds or replaces."""

    @property
    def reach(self) -> int:
        """The lookback: the number of preceding rows this feature reads."""
        return 0

    @property
    def warmup(self) -> int:
        """The number of warm-up rows to drop from the start of each series."""
        return self.reach

    @abstractmethod
    def add_to(self, scan: SeriesScan) -> None:
        """Add this feature's output columns to the scan."""


class ColumnFeature(Feature):
    """A feature whose outputs are Spark column expressions."""

    @abstractmethod
    def expressions(self, window: WindowSpec) -> list[Column]:
        """Return one expression per output. `window` is partitioned by series and ordered by time."""

    def add_to(self, scan: SeriesScan) -> None:
        scan.define(
            self.inputs,
            dict(zip(self.outputs, self.expressions(scan.in_order), strict=True)),
        )


# Maps the names used in settings files to feature classes.
FEATURE_KINDS: Registry[type[Feature]] = Registry("feature kind")
