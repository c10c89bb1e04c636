"""Row-wise features, which depend only on the current row."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import col, concat, dayofmonth, hour, lit, month, weekofyear

from gustline.errors import require
from gustline.features.base import FEATURE_KINDS, ColumnFeature
from gustline.functions.numeric import (
    COMBINERS,
    MATH_OPERATIONS,
    compass_sector,
    finite_or_null,
)
from gustline.names import DIRECTION, TIME
from gustline.registry import Registry

# Week numbers follow ISO 8601.
CALENDAR_PARTS: Registry[Callable[[str], Column]] = Registry(
    "calendar part",
    {"hour": hour, "day": dayofmonth, "week": weekofyear, "month": month},
)


@FEATURE_KINDS.register("calendar")
@dataclass(frozen=True)
class Calendar(ColumnFeature):
    """Date parts extracted from the row's timestamp, each in a column named after the part."""

    parts: tuple[str, ...]

    def __post_init__(self) -> None:
        CALENDAR_PARTS.check(*self.parts)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (TIME,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return self.parts

    def expressions(self, window: WindowSpec) -> list[Column]:
        return [CALENDAR_PARTS[part](TIME) for part in self.parts]


@FEATURE_KINDS.register("math")
@dataclass(frozen=True)
class Math(ColumnFeature):
    """A math operation on one column, named `<column>_<suffix or operation>`. Undefined results are null."""

    column: str
    operation: str
    parameters: Mapping[str, object] = field(default_factory=dict)
    suffix: str | None = None

    def __post_init__(self) -> None:
        MATH_OPERATIONS.check(self.operation)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (f"{self.column}_{self.suffix or self.operation}",)

    def expressions(self, window: WindowSpec) -> list[Column]:
        return [
            finite_or_null(
                MATH_OPERATIONS[self.operation](col(self.column), **self.parameters)
            )
        ]


@FEATURE_KINDS.register("sector")
@dataclass(frozen=True)
class Sector(ColumnFeature):
    """The compass sector of a direction, as an index or as a label such as "d3"."""

    sectors: int = 12
    name: str = "side"
    as_label: bool = False
    column: str = DIRECTION

    def __post_init__(self) -> None:
        require(self.sectors >= 1, "a compass needs at least one sector")

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)

    def expressions(self, window: WindowSpec) -> list[Column]:
        sector = compass_sector(col(self.column), self.sectors)
        return [concat(lit("d"), sector.cast("string")) if self.as_label else sector]


@FEATURE_KINDS.register("combine")
@dataclass(frozen=True)
class Combine(ColumnFeature):
    """A combiner applied to several columns, named by joining their names and the suffix. Undefined results are null."""

    columns: tuple[str, ...]
    combiner: str
    suffix: str | None = None

    def __post_init__(self) -> None:
        COMBINERS.check(self.combiner)
        require(self.columns, "there are no columns to combine")

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.columns

    @property
    def outputs(self) -> tuple[str, ...]:
        return ("_".join(filter(None, (*self.columns, self.suffix))),)

    def expressions(self, window: WindowSpec) -> list[Column]:
        return [
            finite_or_null(
                COMBINERS[self.combiner](
                    *(col(name).cast("double") for name in self.columns)
                )
            )
        ]
