"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a folder of Parquet extracts, and dates come from :mod:`.parameters`. Queries that
write tables use the session's checkpoint directory; :mod:`riskframe.plans` provides the same jobs
with a configurable output folder.

Where a result can be expressed in SQL, the constant ``<NAME>_SQL`` follows the function ``<name>``.
It is a DuckDB reference implementation over views named after the extracts, written for clarity
rather than scalability. The tests check that both return the same result.
"""
