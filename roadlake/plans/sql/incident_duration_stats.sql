-- Duration statistics per severity; invalid rows have no end or end before start.
WITH b AS (
  SELECT Severity,
         CASE WHEN End_Time IS NOT NULL AND End_Time >= Start_Time
              THEN CAST(epoch_us(End_Time) - epoch_us(Start_Time) AS DOUBLE) / 60000000.0 END AS minutes
  FROM accident_history
)
SELECT Severity, count(*) AS "rows", count(*) FILTER (WHERE minutes IS NULL) AS invalid,
       avg(minutes) AS mean_minutes, quantile_disc(minutes, 0.5) AS median_minutes, max(minutes) AS max_minutes
FROM b GROUP BY ALL
