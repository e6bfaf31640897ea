"""Packaged jobs.  Each takes a session and the folder of landed tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that store
results write under the session's shared checkpoint folder unless given an
output folder, and return what they wrote.

Jobs that report relative to a clock default to :data:`AS_OF`, so repeated
runs over the same tables give the same answer; pass ``now`` for a live run.
"""

import datetime as dt

# Default evaluation time of the packaged reports.
AS_OF = dt.datetime(2025, 7, 3, tzinfo=dt.timezone.utc)
# Default recency window for releases.
MAX_AGE = dt.timedelta(days=30)
