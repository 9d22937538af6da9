-- Incidents and severe share by hour and civil twilight.
SELECT CAST(hour(timezone('UTC', Start_Time)) AS INTEGER) AS "Hour", Civil_Twilight,
       count(*) AS incidents, count(*) FILTER (WHERE Severity >= 3) AS severe,
       CAST(count(*) FILTER (WHERE Severity >= 3) AS DOUBLE) / count(*) AS severe_share
FROM accident_history GROUP BY ALL
