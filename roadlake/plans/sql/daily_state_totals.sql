-- Daily incidents per state, severe ones and mean severity.
SELECT CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", State, count(*) AS incidents,
       count(*) FILTER (WHERE Severity >= 3) AS severe, avg(CAST(Severity AS DOUBLE)) AS mean_severity
FROM accident_history GROUP BY ALL
