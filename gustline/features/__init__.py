"""Feature engineering for hourly time series, driven by a declarative specification."""

from gustline.features.base import FEATURE_KINDS, ColumnFeature, Feature
from gustline.features.history import (
    WINDOW_REDUCERS,
    Bands,
    Difference,
    LagDifferences,
    Lags,
    Rolling,
    Smooth,
    Wavelets,
    WindowReducer,
)
from gustline.features.rowwise import Calendar, Combine, Math, Sector
from gustline.features.spec import (
    FeatureSpec,
    build_features,
    row_features,
    with_features,
)
from gustline.features.standard import STANDARD_FEATURES

__all__ = [
    "FEATURE_KINDS",
    "STANDARD_FEATURES",
    "WINDOW_REDUCERS",
    "Bands",
    "Calendar",
    "ColumnFeature",
    "Combine",
    "Difference",
    "Feature",
    "FeatureSpec",
    "LagDifferences",
    "Lags",
    "Math",
    "Rolling",
    "Sector",
    "Smooth",
    "Wavelets",
    "WindowReducer",
    "build_features",
    "row_features",
    "with_features",
]
