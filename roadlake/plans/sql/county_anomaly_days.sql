-- County days far above the previous 28 calendar days.
WITH d AS (
  SELECT County, State, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", count(*) AS incidents
  FROM accident_history WHERE County IS NOT NULL GROUP BY ALL
), s AS (
  SELECT a.County, a.State, a."Date", a.incidents,
         coalesce((SELECT sum(b.incidents) FROM d b WHERE b.County = a.County AND b.State IS NOT DISTINCT FROM a.State
                   AND b."Date" BETWEEN a."Date" - 28 AND a."Date" - 1), 0) AS s1,
         coalesce((SELECT sum(b.incidents * b.incidents) FROM d b WHERE b.County = a.County AND b.State IS NOT DISTINCT FROM a.State
                   AND b."Date" BETWEEN a."Date" - 28 AND a."Date" - 1), 0) AS s2,
         min(a."Date") OVER (PARTITION BY a.County, a.State) AS first_day
  FROM d a
)
SELECT County, State, "Date", incidents, s1 / 28.0 AS baseline_mean,
       sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE) / 784.0) AS baseline_std,
       incidents > s1 / 28.0 + 3 * sqrt(CAST(28 * s2 - s1 * s1 AS DOUBLE) / 784.0) AND incidents >= 5 AS anomaly
FROM s WHERE "Date" - 28 >= first_day
