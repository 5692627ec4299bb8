"""Feed polling and task retry settings."""

# Polling. Publication times are local to this time zone; all other times are UTC.
FEED_ZONE = "America/Los_Angeles"
POLL_SECONDS = 60
REQUEST_TIMEOUT_SECONDS = 120
HIGH_WATER_MARK_LAG_MINUTES = 60
WINDOW_OVERLAP_MINUTES = 60
LOOKBACK_MINUTES = HIGH_WATER_MARK_LAG_MINUTES + WINDOW_OVERLAP_MINUTES

# Task statuses, in report display order.
STATUSES = ("running", "pending", "failed", "done")
ACTIVE_STATUSES = ("pending", "running")

# Maximum attempts per priority; 1 is the highest priority.
RETRY_BUDGETS = {1: 10, 2: 5, 3: 3}
DEFAULT_PRIORITY = 3
INITIAL_BACKOFF_MINUTES = 5
STUCK_MINUTES = 10

# The day-ahead market, whose tasks come first in the legacy ranking.
FIRST_MARKET = "DAM"

# Worker settings and truncation limits for error output.
WORKERS = 3
WORKER_POLL_SECONDS = 10
RUN_TIMEOUT_SECONDS = 300
MAX_STDERR_CHARS = 500
MAX_ERROR_CHARS = 2000

# Audit message template for recovered tasks. Placeholders: sweep time, threshold, start time,
# attempt count, maximum attempts and previous error.
RECOVERY_NOTE = (
    "Recovered by stuck-job sweep at %s after %s min threshold "
    "(was running since %s, attempt %s/%s). Prior error: %s"
)
