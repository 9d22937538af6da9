-- Incidents per five-degree Celsius band, per day and place.
WITH h AS (
  SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
         (CAST(Temperature_F AS DOUBLE) - 32.0) / 1.8::DOUBLE AS c
  FROM accident_history
)
SELECT CASE
    WHEN c IS NULL THEN '+45 C'
    WHEN c <= -20 THEN '>(-)20 C'
    WHEN c <= -15 THEN '(-)20-(-)15 C'
    WHEN c <= -10 THEN '(-)15-(-)10 C'
    WHEN c <= -5 THEN '(-)10-(-)5 C'
    WHEN c <= 0 THEN '(-)5-0 C'
    WHEN c <= 5 THEN '0-5 C'
    WHEN c <= 10 THEN '5-10 C'
    WHEN c <= 15 THEN '10-15 C'
    WHEN c <= 20 THEN '15-20 C'
    WHEN c <= 25 THEN '20-25 C'
    WHEN c <= 30 THEN '25-30 C'
    WHEN c <= 35 THEN '30-35 C'
    WHEN c <= 40 THEN '35-40 C'
    WHEN c <= 45 THEN '40-45 C'
    ELSE '+45 C' END AS temperature_label,
  "Date", County, State, Country, count(*) AS "count"
FROM h GROUP BY ALL
