"""ETL jobs that write data: the daily run, backfills, table and database loads, exports and imports."""
