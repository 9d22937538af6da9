-- The five busiest counties of each state.
WITH c AS (
  SELECT State, County, count(*) AS incidents FROM accident_history
  WHERE County IS NOT NULL AND State IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY State ORDER BY incidents DESC, County COLLATE "binary") AS INTEGER) AS "rank" FROM c
)
SELECT State, County, incidents, "rank" FROM r WHERE "rank" <= 5
