-- Daily county counts with the trailing seven-day total.
WITH d AS (
  SELECT County, State, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", count(*) AS incidents
  FROM accident_history WHERE County IS NOT NULL GROUP BY ALL
)
SELECT County, State, "Date", incidents,
       CAST(sum(incidents) OVER (PARTITION BY County, State ORDER BY "Date"
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS last_7_days
FROM d
