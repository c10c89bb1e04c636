"""Job settings and TOML config loading. The defaults define the standard run."""

import dataclasses
import importlib
import tomllib
import types
import typing
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product
from typing import Any

from gustline.errors import ConfigurationError, require, require_known
from gustline.features import FEATURE_KINDS, STANDARD_FEATURES, Feature, FeatureSpec
from gustline.functions.times import MODELLED_PERIOD, Period
from gustline.models.settings import (
    ERROR_METRIC_NAMES,
    LearningCurveSettings,
    ForestSettings,
    ModelSettings,
    TuningSettings,
)
from gustline.names import FARM_NAME, TIME
from gustline.operators.clipping import ClipSettings
from gustline.operators.reduction import ReductionSettings
from gustline.operators.selection import Selection, SplitSettings
from gustline.sources.table import PartitionSpec, partition_by_months, by_site

EXPLORED_FEATURES = (
    *("hour", "ws", "wd_sin", "wd_cos", "side", "ws_wd_cos"),
    *("ws_frac", "ws_log", "ws_med24", "ws_l3", "ws_l12"),
)


@dataclass(frozen=True)
class AttachSettings:
    """Settings for imputing missing power from prior predictions, as `wp_pred`, before feature engineering."""

    # Path to a wide-format predictions table. If unset, no predictions are attached.
    predictions: str | None = None
    # Path to a table with the test hours schema. If set, only the hours it lists are imputed.
    listed_hours: str | None = None

    def __post_init__(self) -> None:
        require(
            self.predictions or not self.listed_hours,
            "listed hours need predictions to attach",
        )

    @property
    def paths(self) -> list[str]:
        """Paths of the configured input tables."""
        return [path for path in (self.predictions, self.listed_hours) if path]


@dataclass(frozen=True)
class ExplorationSettings:
    """Settings for the exploratory report. Power is always included alongside the features."""

    features: Selection = Selection(include=EXPLORED_FEATURES)
    sections: tuple[str, ...] = ("corr", "box")
    category: str = FARM_NAME
    standardise_boxes: bool = True

    def __post_init__(self) -> None:
        require(self.sections, "a report needs at least one section")
        require_known(
            self.sections, ("corr", "box", "lines", "density"), "report section"
        )


@dataclass(frozen=True)
class ImportanceSettings:
    """Settings for the feature importance report."""

    features: Selection = Selection()
    forest: ForestSettings = ForestSettings()
    repeats: int = 10
    whisker: float = 10.0
    predictive_power: bool = False

    def __post_init__(self) -> None:
        require(self.repeats >= 1, "a feature must be shuffled at least once")


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and retention settings for file streams."""

    # Trigger interval, e.g. "1 minute". If unset, the stream processes all available data and stops.
    interval: str | None = None
    # If set, the file count limit replaces the byte limit.
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int = 64 << 30
    # If set, a running stream deletes directories it wrote once this many newer versions no longer reference them.
    keep_versions: int | None = None


@dataclass(frozen=True)
class StorageSettings:
    """Partitioning of incrementally updated tables. A batch rewrites only the partitions it touches."""

    site_buckets: int = 256
    # Tables queried by hour are partitioned by month. Tables queried by site are partitioned by
    # site bucket and by periods of this many months.
    history_months: int = 6

    def __post_init__(self) -> None:
        require(
            min(self.site_buckets, self.history_months) >= 1, "folder sizes start at 1"
        )

    @property
    def by_time(self) -> tuple[PartitionSpec, ...]:
        """Partitioning for tables queried by hour."""
        return (partition_by_months(),)

    @property
    def by_site(self) -> tuple[PartitionSpec, ...]:
        """Partitioning for tables overwritten one farm or site at a time."""
        return (by_site(self.site_buckets),)

    def history(self, column: str = TIME) -> tuple[PartitionSpec, ...]:
        """Return the partitioning for tables that are queried by site and grow along a time column."""
        return *self.by_site, partition_by_months(self.history_months, column)


@dataclass(frozen=True)
class CheckSettings:
    """Which data quality checks to run, and whether a violation fails the job after the report is written."""

    # If unset, run every check whose input tables exist.
    names: tuple[str, ...] | None = None
    fail: bool = False


@dataclass(frozen=True)
class UploadSettings:
    """Settings for parsing files uploaded for scoring."""

    # Maps header aliases to canonical column names.
    header_names: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class BacktestSettings:
    """The backtest's hyperparameter grid and the error metric used for model selection."""

    # Candidate values for any keys in the `model` section. Ties go to earlier values, comparing earlier keys first.
    grid: Mapping[str, list] = field(
        default_factory=lambda: {
            "min_leaf_rows": [30, 10],
            "alpha": [30.0, 0.5],
            "fit_intercept": [True, False],
        }
    )
    decide_by: str = "mse"

    def __post_init__(self) -> None:
        require_known([self.decide_by], ERROR_METRIC_NAMES, "error")
        require(
            all(isinstance(values, list) and values for values in self.grid.values()),
            "a grid needs lists of values",
        )
        self.candidates(ModelSettings())

    def candidates(self, base: ModelSettings) -> list[ModelSettings]:
        """Return the base settings overridden with each grid combination, in tie-breaking order."""
        combinations = (
            dict(zip(self.grid, values, strict=True))
            for values in product(*self.grid.values())
        )
        return [
            _parse_section(ModelSettings, overrides, base, "the backtest grid")
            for overrides in combinations
        ]


@dataclass(frozen=True)
class Settings:
    """Top-level settings for all jobs, with one field per config section."""

    period: Period = MODELLED_PERIOD
    reduction: ReductionSettings = ReductionSettings()
    clip: ClipSettings = ClipSettings()
    attach: AttachSettings = AttachSettings()
    features: FeatureSpec = STANDARD_FEATURES
    split: SplitSettings = SplitSettings()
    exploration: ExplorationSettings = ExplorationSettings()
    importance: ImportanceSettings = ImportanceSettings()
    model: ModelSettings = ModelSettings()
    tuning: TuningSettings = TuningSettings()
    learning_curve: LearningCurveSettings = LearningCurveSettings()
    backtest: BacktestSettings = field(default_factory=BacktestSettings)
    checks: CheckSettings = CheckSettings()
    uploads: UploadSettings = UploadSettings()
    stream: StreamSettings = StreamSettings()
    storage: StorageSettings = StorageSettings()

    @property
    def preparation(self) -> tuple:
        """The sections that the train and predict tables depend on."""
        return (
            self.period,
            self.reduction,
            self.clip,
            self.attach,
            self.features,
            self.split,
        )


def load_settings(path: str) -> Settings:
    """Load a TOML file over the default settings, rejecting unknown keys and values of the wrong type.

    Modules listed under `plugins` are imported first so that they can register custom operations.
    """
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
        for module in config.pop("plugins", ()):
            importlib.import_module(module)
    except (OSError, tomllib.TOMLDecodeError, ModuleNotFoundError) as error:
        raise ConfigurationError(f"{path}: {error}") from error
    return _parse_section(Settings, config, Settings(), "settings")


def serialize_settings(value: Any) -> Any:
    """Convert settings to JSON-serializable data so they can be recorded with the job's output."""
    if dataclasses.is_dataclass(value):
        fields = {
            f.name: serialize_settings(getattr(value, f.name))
            for f in dataclasses.fields(value)
        }
        return (
            {"kind": type(value).__name__, **fields}
            if isinstance(value, Feature)
            else fields
        )
    if isinstance(value, Mapping):
        return {name: serialize_settings(item) for name, item in value.items()}
    if isinstance(value, tuple | list):
        return [serialize_settings(item) for item in value]
    return value if isinstance(value, str | int | float | None) else str(value)


def _parse_section(section_cls: type, config: dict, default: Any, key_path: str) -> Any:
    hints = typing.get_type_hints(section_cls)
    require_known(config, hints, f"key in {key_path}")
    values = {
        key: _parse_value(
            hints[key], config[key], getattr(default, key, None), f"{key_path}.{key}"
        )
        for key in config
    }
    try:
        return (
            dataclasses.replace(default, **values)
            if isinstance(default, section_cls)
            else section_cls(**values)
        )
    except TypeError as error:
        raise ConfigurationError(f"{key_path}: {error}") from error


def _parse_value(hint: Any, raw: Any, default: Any, key_path: str) -> Any:
    for candidate_type in (
        typing.get_args(hint) if isinstance(hint, types.UnionType) else (hint,)
    ):
        base_type = typing.get_origin(candidate_type) or candidate_type
        if base_type is Feature and isinstance(raw, dict):
            fields = dict(raw)
            return _parse_section(
                FEATURE_KINDS[str(fields.pop("kind", None))], fields, None, key_path
            )
        if dataclasses.is_dataclass(base_type) and isinstance(raw, dict):
            return _parse_section(base_type, raw, default, key_path)
        if base_type is tuple and isinstance(raw, list):
            return tuple(
                _parse_value(typing.get_args(candidate_type)[0], item, None, key_path)
                for item in raw
            )
        if base_type is float and type(raw) is int:
            return float(raw)
        if isinstance(raw, base_type) and isinstance(raw, bool) == (base_type is bool):
            return raw
    raise ConfigurationError(f"{key_path} can't be {raw!r}")
