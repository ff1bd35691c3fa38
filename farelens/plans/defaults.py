"""Default parameters of the standard report set.

Scheduled runs pass the real run date; these defaults pin the report set to
the current extract of the feed so that results are reproducible.
"""

import datetime as dt

# Run date of the standard reports: the day after the last complete service day.
REPORT_DATE = dt.date(2024, 7, 3)
# The published three-day validation report: a Monday, a Saturday and a Sunday.
REPORT_DAYS = (dt.date(2024, 6, 24), dt.date(2024, 6, 29), dt.date(2024, 6, 30))
# First day of the transaction history.
HISTORY_START = dt.date(2023, 1, 1)
# Upload delay beyond which a row counts as late, in seconds.
LATE_UPLOAD_SECONDS = 24 * 3600
