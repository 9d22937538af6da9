-- Incidents per one-mph wind band, per day and place.
WITH h AS (
  SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
         CAST(Wind_Speed_mph AS DOUBLE) AS v
  FROM accident_history
)
SELECT CASE
    WHEN v IS NULL THEN '10+ mph'
    WHEN v >= 0 AND v <= 1 THEN '0-1 mph'
    WHEN v > 1 AND v <= 2 THEN '1-2 mph'
    WHEN v > 2 AND v <= 3 THEN '2-3 mph'
    WHEN v > 3 AND v <= 4 THEN '3-4 mph'
    WHEN v > 4 AND v <= 5 THEN '4-5 mph'
    WHEN v > 5 AND v <= 6 THEN '5-6 mph'
    WHEN v > 6 AND v <= 7 THEN '6-7 mph'
    WHEN v > 7 AND v <= 8 THEN '7-8 mph'
    WHEN v > 8 AND v <= 9 THEN '8-9 mph'
    WHEN v > 9 AND v <= 10 THEN '9-10 mph'
    ELSE '10+ mph' END AS wind_speed_label,
  "Date", County, State, Country, count(*) AS "count"
FROM h GROUP BY ALL
