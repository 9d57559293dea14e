"""End-to-end jobs.

Each job is a function ``(spark, tables_dir, ...) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns a lazy result.  Parameters that
the business sets (the run date ``as_of``, campaign ids, limits) are keyword
arguments whose defaults are the standard daily run.  Where a job's result can be
stated in SQL, the module carries that statement as a ``*_SQL`` constant, written
for DuckDB over the same tables, which the test-suite compares with the job.
"""

import datetime as dt

# The standard run date of the daily jobs.
AS_OF = dt.date(2026, 7, 1)
