-- Monthly counts per county with state-month, state and grand-total subtotals.
WITH b AS (
  SELECT State, County, CAST(date_trunc('month', timezone('UTC', Start_Time)) AS DATE) AS "month"
  FROM accident_history
)
SELECT 'county' AS level, State, County, "month", count(*) AS incidents FROM b GROUP BY State, County, "month"
UNION ALL SELECT 'state_month', State, NULL, "month", count(*) FROM b GROUP BY State, "month"
UNION ALL SELECT 'state', State, NULL, NULL, count(*) FROM b GROUP BY State
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*) FROM b
