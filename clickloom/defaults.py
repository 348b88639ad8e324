"""Default business settings for the shop. All can be overridden through job arguments."""

# Default reporting period. Bounds are compared as strings, so a date-only end bound is exclusive.
REPORT_START = "2019-03-01"
REPORT_END = "2019-03-31"

# Page ids from the home page to the payment confirmation.
MAIN_FUNNEL = (1, 2, 3, 4, 5, 6, 7)

# Minimum clicks per user, ad and day for a user to be banned or reported as a heavy clicker.
BAN_THRESHOLD = 100
HEAVY_CLICKER_THRESHOLD = 51

# Micro-batch trigger interval for a live stream, in seconds.
BATCH_SECONDS = 5

# User id shared by all visitors without a cookie.
GUEST_USER = "1"

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = "2019-04-01"

# Allowed lateness relative to the latest event time seen, e.g. when a topic partition lags.
MAX_OUT_OF_ORDER_MINUTES = 60
