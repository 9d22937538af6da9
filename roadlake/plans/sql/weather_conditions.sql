-- Incidents per weather condition text as stored, per day and place.
SELECT Weather_Condition, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country,
       count(*) AS "count"
FROM accident_history GROUP BY ALL
