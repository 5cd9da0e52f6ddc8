"""caseline: incremental, rule-filtered reports over building-case extracts, on Spark.

The library turns three case extracts (cases, case details, custom fields) and a cursor
history into a weekly "new cases" report: join, exclusion rules, cleaning, case-folded
de-duplication, publication with a column profile, and a date cursor that moves the next
run's window forward. Everything is a lazy DataFrame plan; only cursor values and
one-row summaries ever reach the Spark driver.

Sub-packages:

- ``functions``: Column-level helpers (text folding and cleaning, calendar arithmetic).
- ``operators``: DataFrame operators (rules, joins, the report, profiles, data checks,
  cursors, skew-safe joins).
- ``sources``: declared-schema readers, the JDBC reader, stored SQL, and the CSV sink.
- ``plans``: whole jobs (one weekly run, catch-up runs, backfill, all feeds at once).
- ``streaming``: the same report kept current with Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
