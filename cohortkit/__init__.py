"""cohortkit: cohort analytics over a hospital data warehouse, written as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   - reading warehouse tables, cohort CSV files and nested report files; writing extracts.
* ``functions`` - column expressions (text matching, date parsing, id coercion, elapsed time).
* ``operators`` - DataFrame-to-DataFrame building blocks (cleaning, temporal joins, stays, notes, audits).
* ``plans``     - the user-level jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs that keep output tables up to date as rows arrive.
"""

from cohortkit.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
