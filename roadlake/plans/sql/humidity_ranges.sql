-- Incidents per ten-percent humidity band, per day and place.
WITH h AS (
  SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
         CAST(Humidity_percent AS DOUBLE) AS v
  FROM accident_history
)
SELECT CASE
    WHEN v IS NULL THEN 'Unknown'
    WHEN v >= 0 AND v <= 10 THEN '0-10 %'
    WHEN v > 10 AND v <= 20 THEN '10-20 %'
    WHEN v > 20 AND v <= 30 THEN '20-30 %'
    WHEN v > 30 AND v <= 40 THEN '30-40 %'
    WHEN v > 40 AND v <= 50 THEN '40-50 %'
    WHEN v > 50 AND v <= 60 THEN '50-60 %'
    WHEN v > 60 AND v <= 70 THEN '60-70 %'
    WHEN v > 70 AND v <= 80 THEN '70-80 %'
    WHEN v > 80 AND v <= 90 THEN '80-90 %'
    WHEN v > 90 AND v <= 100 THEN '90-100 %'
    ELSE 'Unknown' END AS humidity_label,
  "Date", County, State, Country, count(*) AS "count"
FROM h GROUP BY ALL
