"""Default parameters of the ready-made jobs.

They describe the recorded data set: one replayed hour starting at 07:00:00 UTC
on 2 March 2026, sampled every 5 seconds. Every job takes them as arguments.
"""

from datetime import datetime, timezone

from linkpulse.operators.replay import DEFAULT_HORIZON, DEFAULT_STEP, WAITING_MARKER

# First instant of the replayed hour; event time is this plus the log's t.
REPLAY_START = datetime(2026, 3, 2, 7, 0, 0, tzinfo=timezone.utc)
# The whole replayed hour as a period, both ends inclusive.
WHOLE_HOUR = ("02/03/2026 07:00:00", "02/03/2026 08:00:00")
# The hour without its first and last ten minutes.
MIDDLE_OF_HOUR = ("02/03/2026 07:10:00", "02/03/2026 07:50:00")
# Links without statistics from the last ten seconds of the hour count as stale.
STALE_BEFORE = datetime(2026, 3, 2, 7, 59, 50, tzinfo=timezone.utc)
# Window length and origin for the per-window questions.
WINDOW_SECONDS = 300
WINDOW_ORIGIN = REPLAY_START

# Allowed delays to compare, in seconds.
ALLOWED_DELAYS = (0, 60, 300, 600, 1200, 1800)
# Speeds are forecast for the last quarter of the hour.
FORECAST_CUT_OFF = datetime(2026, 3, 2, 7, 45, 0, tzinfo=timezone.utc)
FORECAST_WINDOWS = 3

STEP = DEFAULT_STEP
HORIZON = DEFAULT_HORIZON
MARKERS = (WAITING_MARKER,)
