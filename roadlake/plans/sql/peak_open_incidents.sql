-- Counts open incidents anew at midnight and at every start of a day.
WITH kept AS (
  SELECT DISTINCT * FROM accident_history WHERE County IS NOT NULL AND End_Time > Start_Time
), moments AS (
  SELECT State, County, CAST(Start_Time AS DATE) AS Date, Start_Time AS moment FROM kept
  UNION
  SELECT State, County, CAST(Start_Time AS DATE), CAST(CAST(Start_Time AS DATE) AS TIMESTAMPTZ) FROM kept
), counted AS (
  SELECT m.State, m.County, m.Date, m.moment, count(k.County) AS open
  FROM moments m LEFT JOIN kept k
    ON k.County = m.County AND k.State IS NOT DISTINCT FROM m.State AND k.Start_Time <= m.moment AND k.End_Time > m.moment
  GROUP BY ALL
)
SELECT State, County, Date, max(open) AS peak_open, min(moment) FILTER (open = top) AS peak_time
FROM (SELECT *, max(open) OVER (PARTITION BY State, County, Date) AS top FROM counted)
GROUP BY State, County, Date
