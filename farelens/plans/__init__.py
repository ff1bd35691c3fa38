"""End-to-end jobs: each reads a tables folder and returns (or publishes) a report.

Every job function takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults reproduce the standard report set (see :mod:`farelens.plans.defaults`).
Where plain SQL can state a job's result, the module keeps it beside the job
as a ``*_SQL`` constant written for DuckDB over the same tables; the test
suite compares both.
"""
