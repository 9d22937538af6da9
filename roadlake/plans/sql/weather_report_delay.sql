-- Delay between weather observation and incident start, per state.
WITH b AS (
  SELECT State, CAST(epoch_us(Start_Time) - epoch_us(Weather_Timestamp) AS DOUBLE) / 60000000.0 AS delay
  FROM accident_history
)
SELECT State, count(*) AS "rows", count(*) FILTER (WHERE delay IS NULL) AS missing,
       quantile_disc(delay, 0.5) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 60 OR delay < 0) AS over_hour
FROM b GROUP BY ALL
