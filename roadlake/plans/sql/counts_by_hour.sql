-- Incidents per hour of day, per day and place.
SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date",
       CAST(hour(timezone('UTC', Start_Time)) AS INTEGER) AS "Hour",
       County, State, Country, count(*) AS "count"
FROM accident_history GROUP BY ALL
