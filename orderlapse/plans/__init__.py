"""Named queries: predefined plans over a folder of source tables.

Each takes ``(spark, folder)`` and returns a DataFrame. For reproducibility, queries use a fixed
as-of date unless other ``params`` are passed; the operators, jobs and CLI default to the current
date. Queries that write output use a new scratch folder.

Most queries have an accompanying ``.sql`` file with the equivalent query in plain DuckDB SQL.
"""

from datetime import date

from orderlapse.params import ReportParams

PINNED_PARAMS = ReportParams(as_of=date(2022, 10, 15))
# The change log starts after the pinned date, so queries that include it run as of a month later.
AFTER_CHANGES_PARAMS = PINNED_PARAMS.on(date(2022, 11, 15))
