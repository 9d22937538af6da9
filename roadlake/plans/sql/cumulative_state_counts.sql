-- Running total of incidents per state, day by day.
WITH d AS (
  SELECT State, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", count(*) AS incidents
  FROM accident_history GROUP BY ALL
)
SELECT State, "Date", incidents,
       CAST(sum(incidents) OVER (PARTITION BY State ORDER BY "Date") AS BIGINT) AS running_total
FROM d
