-- Incidents per five-km/h wind band, per day and place.
WITH h AS (
  SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
         CAST(Wind_Speed_mph AS DOUBLE) * 1.60934::DOUBLE AS v
  FROM accident_history
)
SELECT CASE
    WHEN v IS NULL THEN 'NaN'
    WHEN v >= 0 AND v <= 5 THEN '0-5 kmph'
    WHEN v > 5 AND v <= 10 THEN '5-10 kmph'
    WHEN v > 10 AND v <= 15 THEN '10-15 kmph'
    WHEN v > 15 AND v <= 20 THEN '15-20 kmph'
    WHEN v > 20 AND v <= 25 THEN '20-25 kmph'
    WHEN v > 25 AND v <= 30 THEN '25-30 kmph'
    ELSE '+30 kmph' END AS wind_speed_label,
  "Date", County, State, Country, count(*) AS "count"
FROM h GROUP BY ALL
