"""Default values for job options. Dates are fixed to keep reports reproducible."""

from datetime import date

AS_OF = date(2024, 12, 31)
RUN_DATE = date(2025, 1, 6)

# Five years of 365 days, ignoring leap days.
LOOKBACK_DAYS = 5 * 365
TOP_COUNT = 5

# Anomaly threshold: a NAV that doubles or halves between consecutive price dates is implausible.
JUMP_FACTOR = 2.0
