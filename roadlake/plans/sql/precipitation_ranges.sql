-- Incidents per 0.25 cm precipitation band, per day and place.
WITH h AS (
  SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
         CAST(Precipitation_in AS DOUBLE) * 2.54::DOUBLE AS v
  FROM accident_history
)
SELECT CASE
    WHEN v IS NULL THEN '>5.0 cm'
    WHEN v >= 0 AND v <= 0.25 THEN '0-0.25 cm'
    WHEN v > 0.25 AND v <= 0.5 THEN '0.25-0.5 cm'
    WHEN v > 0.5 AND v <= 0.75 THEN '0.5-0.75 cm'
    WHEN v > 0.75 AND v <= 1.0 THEN '0.75-1.0 cm'
    WHEN v > 1.0 AND v <= 1.25 THEN '1.0-1.25 cm'
    WHEN v > 1.25 AND v <= 1.5 THEN '1.25-1.5 cm'
    WHEN v > 1.5 AND v <= 1.75 THEN '1.5-1.75 cm'
    WHEN v > 1.75 AND v <= 2.0 THEN '1.75-2.0 cm'
    WHEN v > 2.0 AND v <= 2.25 THEN '2.0-2.25 cm'
    WHEN v > 2.25 AND v <= 2.5 THEN '2.25-2.5 cm'
    WHEN v > 2.5 AND v <= 2.75 THEN '2.5-2.75 cm'
    WHEN v > 2.75 AND v <= 3.0 THEN '2.75-3.0 cm'
    WHEN v > 3.0 AND v <= 3.25 THEN '3.0-3.25 cm'
    WHEN v > 3.25 AND v <= 3.5 THEN '3.25-3.5 cm'
    WHEN v > 3.5 AND v <= 3.75 THEN '3.5-3.75 cm'
    WHEN v > 3.75 AND v <= 4.0 THEN '3.75-4.0 cm'
    WHEN v > 4.0 AND v <= 4.25 THEN '4.0-4.25 cm'
    WHEN v > 4.25 AND v <= 4.5 THEN '4.25-4.5 cm'
    WHEN v > 4.5 AND v <= 4.75 THEN '4.5-4.75 cm'
    WHEN v > 4.75 AND v <= 5.0 THEN '4.75-5.0 cm'
    ELSE '>5.0 cm' END AS precipitation_label,
  "Date", County, State, Country, count(*) AS "count"
FROM h GROUP BY ALL
