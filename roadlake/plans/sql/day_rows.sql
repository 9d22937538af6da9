-- History rows of event day 2024-01-02, all columns, repeats kept.
SELECT * REPLACE (timezone('UTC', Start_Time) AS Start_Time, timezone('UTC', End_Time) AS End_Time,
                  timezone('UTC', Weather_Timestamp) AS Weather_Timestamp)
FROM accident_history
WHERE CAST(timezone('UTC', Start_Time) AS DATE) = DATE '2024-01-02'
