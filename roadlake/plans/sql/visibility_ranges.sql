-- Incidents per one-km visibility band, counted per day and place, keys then dropped.
WITH h AS (
  SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
         CAST(Visibility_mi AS DOUBLE) * 1.60934::DOUBLE AS v
  FROM accident_history
), g AS (
  SELECT CASE
      WHEN v IS NULL THEN 'NaN'
      WHEN v >= 0 AND v <= 1 THEN '0-1 km'
      WHEN v > 1 AND v <= 2 THEN '1-2 km'
      WHEN v > 2 AND v <= 3 THEN '2-3 km'
      WHEN v > 3 AND v <= 4 THEN '3-4 km'
      WHEN v > 4 AND v <= 5 THEN '4-5 km'
      WHEN v > 5 AND v <= 6 THEN '5-6 km'
      WHEN v > 6 AND v <= 7 THEN '6-7 km'
      WHEN v > 7 AND v <= 8 THEN '7-8 km'
      WHEN v > 8 AND v <= 9 THEN '8-9 km'
      WHEN v > 9 AND v <= 10 THEN '9-10 km'
      ELSE '+10 km' END AS visibility_label,
    "Date", County, State, Country, count(*) AS "count"
  FROM h GROUP BY ALL
)
SELECT visibility_label, "count" FROM g
