-- uses: fetch_dates
SELECT run_date - 3 AS start_date, run_date AS end_date FROM fetch_dates
