-- Street episodes: distinct rows ordered by start; a gap above 30 minutes starts a new episode.
WITH d AS (
  SELECT DISTINCT * FROM accident_history WHERE Street IS NOT NULL AND County IS NOT NULL AND State IS NOT NULL
), g AS (
  SELECT State, County, Street, Start_Time, Severity,
         CASE WHEN lag(Start_Time) OVER w IS NULL OR Start_Time - lag(Start_Time) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS brk
  FROM d WINDOW w AS (PARTITION BY State, County, Street ORDER BY Start_Time)
), e AS (
  SELECT *, sum(brk) OVER (PARTITION BY State, County, Street ORDER BY Start_Time, brk DESC
                           ROWS UNBOUNDED PRECEDING) AS episode
  FROM g
)
SELECT State, County, Street, timezone('UTC', min(Start_Time)) AS first_start,
       timezone('UTC', max(Start_Time)) AS last_start, count(*) AS incidents, max(Severity) AS max_severity
FROM e GROUP BY State, County, Street, episode
