"""Run parameters shared by the jobs."""

import datetime as dt

# Moment of the daily run: the export batch is stamped with it, reports count
# back from its date and the quality gate rejects posts dated after it.
RUN_TIME = dt.datetime(2025, 7, 1, 0, 0, 0)
AS_OF = RUN_TIME.date()
# Channel used by the single-channel reports when none is given.
DEFAULT_CHANNEL = "Kestrel Pharma Market"
# Exports fetched on or after this moment form the scrape batch of the run.
SCRAPE_BATCH_SINCE = dt.datetime(2025, 6, 23, 0, 0, 0)
