"""tallysheet: time-and-attendance analytics on Spark.

Turns job time, leave and clock punches into daily timesheets and shift
durations, applies rounding, break, travel and cap rules to keep a ledger of
billable hours, maintains non-overlapping job assignments, validates and
merges master-data feeds, and produces pay-period grids, exception reports
and reconciliations.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own relational operators, so Catalyst plans and AQE runs
them at any scale.

Layout:

* ``sources``   typed scans, uploads, sinks and versioned table writes
* ``functions`` column expressions shared by the operators
* ``operators`` the relational operators, grouped by business area
* ``plans``     end-to-end jobs that read a folder of tables and compose
                operators; each takes ``(spark, data_dir)``
* ``streaming`` incremental refresh with Structured Streaming
"""

from tallysheet.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
