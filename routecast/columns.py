"""Column names shared by every module."""

ORIGIN = "origin"
DESTINATION = "destination"
DAY = "day"
DEMAND = "demand"
FORECAST = "forecast"

# The key of a route series.
ROUTE = (ORIGIN, DESTINATION)

# The clean history schema, in the order the raw columns are bound.
HISTORY_COLUMNS = (ORIGIN, DESTINATION, DAY, DEMAND)

# Lag and rolling-mean features, then the calendar features, in model order.
LAG_DAYS = (7, 14, 21, 28)
ROLLING_DAYS = (7, 14)
CALENDAR_FEATURES = (
    "month",
    "day_of_month",
    "day_of_week",
    "is_weekend",
    "is_month_start",
    "is_month_end",
    "is_holiday",
    "is_discount_season",
)
LAG_FEATURES = tuple(f"lag_{k}" for k in LAG_DAYS)
ROLLING_FEATURES = tuple(f"rolling_mean_{k}" for k in ROLLING_DAYS)
MODEL_FEATURES = LAG_FEATURES + ROLLING_FEATURES + CALENDAR_FEATURES

# Days at the start of every series that lack a full set of lag features.
WARMUP_DAYS = max(LAG_DAYS)
