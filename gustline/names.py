"""Shared column names and domain constants."""

SITE = "site_id"
FARM_NAME = "windfarm"
TIME = "valid_at"
LEAD = "hors"
SPEED = "ws"
DIRECTION = "wd"
POWER = "wp"

FARM = (SITE, FARM_NAME)
FARM_HOUR = (SITE, FARM_NAME, TIME)
SITE_HOUR = (SITE, TIME)

# Sort order for user-facing output files.
TIME_ORDER = (SITE, TIME, FARM_NAME)

# East and north wind components, speed and direction.
MEASURES = ("u", "v", "ws", "wd")

# Farms that have a column in the wide meter and prediction tables.
METERED_FARMS = ("wp1", "wp2", "wp3", "wp4", "wp5", "wp6")

# Lead times range from 1 to 48 hours, so a farm-hour has at most 48 forecasts after deduplication.
MAX_LEAD = 48

# Forecast runs are issued twice a day, so each hour normally has four forecasts.
FORECASTS_PER_HOUR = 4
