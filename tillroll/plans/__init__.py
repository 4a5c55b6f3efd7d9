"""Runnable jobs and reports.

Each public function takes ``(spark, data_dir)``, reads the landed tables
below ``data_dir`` (``pos_lines``, ``pos_messages``, ``product_catalog``,
``branch_directory``, one Parquet file each) and returns a DataFrame.  Jobs
that publish tables write them below :func:`tillroll.context.output_root`.

Modules ending in ``_sql`` hold DuckDB statements that state, over the same
tables, what a report returns; the tests compare each report with them.
"""
