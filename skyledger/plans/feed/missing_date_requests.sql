-- uses: feed_days
WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(start_date), max(end_date), INTERVAL 1 DAY)) AS DATE)
               AS searching_date
    FROM feed_responses
),
missing AS (
    SELECT searching_date AS day,
           day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS run
    FROM calendar ANTI JOIN feed_days USING (searching_date)
)
SELECT CAST(min(day) AS VARCHAR) AS start_date, CAST(max(day) AS VARCHAR) AS end_date,
       CAST(count(*) AS INTEGER) AS date_count
FROM (SELECT *, (day - min(day) OVER (PARTITION BY run)) // 4 AS part FROM missing)
GROUP BY run, part
