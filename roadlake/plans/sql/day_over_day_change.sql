-- Each state's daily count against the previous calendar day.
WITH d AS (
  SELECT State, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", count(*) AS incidents
  FROM accident_history GROUP BY ALL
)
SELECT a.State, a."Date", a.incidents, coalesce(b.incidents, 0) AS previous,
       a.incidents - coalesce(b.incidents, 0) AS change
FROM d a LEFT JOIN d b ON a.State IS NOT DISTINCT FROM b.State AND b."Date" = a."Date" - 1
