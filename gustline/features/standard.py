"""The standard feature set used to train the power model."""

from gustline.features.history import Difference, Lags, Rolling
from gustline.features.rowwise import Calendar, Combine, Math, Sector
from gustline.features.spec import FeatureSpec

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

_DIRECTION_COLUMNS = ("wd_sin", "wd_cos")
_SPEED_COLUMNS = ("ws", "ws_wd_sin", "ws_wd_cos")

SECOND_DIFFERENCES = tuple(
    Difference(name, 2, step) for name in ("ws", *_DIRECTION_COLUMNS) for step in (1, 3)
)

STANDARD_FEATURES = FeatureSpec(
    features=(
        Calendar(("hour", "month")),
        Math("wd", "sin"),
        Math("wd", "cos"),
        Math("ws", "log", {"add": 1}),
        Math("ws", "power", {"exponent": -1, "add": 1}, suffix="frac"),
        Math("ws", "exp"),
        Sector(12),
        *(
            Combine(("ws", name), "cp_exp", suffix="cp_exp")
            for name in _DIRECTION_COLUMNS
        ),
        *(Combine(("ws", name), "product") for name in _DIRECTION_COLUMNS),
        *SECOND_DIFFERENCES,
        *(Lags(name, (3, 6, 9, 12, 24)) for name in _SPEED_COLUMNS),
        *(
            Rolling(name, "med", length)
            for name in ("ws", "ws_wd_cos")
            for length in (HOURS_PER_DAY, HOURS_PER_WEEK)
        ),
        *(
            Rolling(name, "std", length)
            for name in _SPEED_COLUMNS
            for length in (HOURS_PER_DAY, HOURS_PER_WEEK)
        ),
    ),
    drop=("u", "v", "wd", "hors"),
)

# The numeric feature columns of the resulting table, in order.
STANDARD_COLUMNS = (
    "ws",
    *(name for feature in STANDARD_FEATURES.features for name in feature.outputs),
)
