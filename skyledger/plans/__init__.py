"""End-to-end jobs and reports, organized by subject.

Most consist of a DataFrame transformation and an entry point that takes ``(spark, data_dir)`` and
runs it on a directory of Parquet tables. The ``.sql`` file named after each entry point defines
its result in plain SQL.
"""
