-- One row per distinct whole row.
SELECT DISTINCT * REPLACE (timezone('UTC', Start_Time) AS Start_Time, timezone('UTC', End_Time) AS End_Time,
                           timezone('UTC', Weather_Timestamp) AS Weather_Timestamp)
FROM accident_history
