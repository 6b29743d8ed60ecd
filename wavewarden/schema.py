"""Column names and constants shared across the library."""

SERIES_KEYS = ["category", "series_name"]
POINT_COLUMNS = [*SERIES_KEYS, "ts", "value"]
LABEL_WINDOW_COLUMNS = [*SERIES_KEYS, "window_start", "window_end"]

# Model input features, in the order they appear in every frame.
FEATURES = [
    "value",
    "rolling_mean",
    "rolling_std",
    "rolling_zscore",
    "rate_of_change",
    "lag_1",
    "lag_2",
]

# Rows per rolling window and per model sequence: one hour of five-minute readings.
WINDOW_SIZE = 12

# Default categories for training (sampled every five minutes) and for the live feed.
TRAINING_CATEGORIES = (
    "cloud_hosts",
    "social_mentions",
    "synthetic_calm",
    "synthetic_faulty",
)
STREAMED_CATEGORIES = ("cloud_hosts", "synthetic_faulty")
