-- The fifty tenth-of-a-degree cells with the most incidents.
WITH c AS (
  SELECT CAST(floor(Start_Lat * 10) / 10 AS DECIMAL(38,9)) AS cell_lat,
         CAST(floor(Start_Lng * 10) / 10 AS DECIMAL(38,9)) AS cell_lng,
         count(*) AS incidents, count(*) FILTER (WHERE Severity >= 3) AS severe
  FROM accident_history GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY incidents DESC, cell_lat ASC NULLS LAST, cell_lng ASC NULLS LAST) AS INTEGER) AS "rank" FROM c
)
SELECT * FROM r WHERE "rank" <= 50
