"""Runnable warehouse jobs.

Every job here takes ``(spark, base_dir)`` -- the folder holding the
warehouse's input tables as ``<name>.parquet`` -- plus keyword parameters,
reads what it needs and returns a DataFrame.  Jobs that store results write
under the session's warehouse folder (see ``starmart.session``).
"""

import datetime as dt

# The reporting date of the bundled warehouse tables; every job takes its own
# ``as_of`` keyword to report on another day.
REPORTING_DATE = dt.date(2025, 3, 31)
