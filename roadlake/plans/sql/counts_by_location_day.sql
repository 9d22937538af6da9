-- Incidents per day and place, with a printable address.
WITH g AS (
  SELECT City, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date", County, State, Country, count(*) AS "count"
  FROM accident_history GROUP BY ALL
)
SELECT "Date", concat_ws(', ', City, County, State, Country) AS Address, City, State, "count" FROM g
