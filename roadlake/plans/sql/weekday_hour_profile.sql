-- Incidents by ISO weekday and hour.
SELECT CAST(isodow(timezone('UTC', Start_Time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', Start_Time)) AS INTEGER) AS "Hour",
       count(*) AS incidents, count(*) FILTER (WHERE Severity >= 3) AS severe
FROM accident_history GROUP BY ALL
