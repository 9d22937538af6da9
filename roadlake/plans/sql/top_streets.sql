-- The ten streets with the most incidents in each state.
WITH c AS (
  SELECT State, Street, count(*) AS incidents FROM accident_history
  WHERE Street IS NOT NULL AND State IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY State ORDER BY incidents DESC, Street COLLATE "binary") AS INTEGER) AS "rank" FROM c
)
SELECT State, Street, incidents, "rank" FROM r WHERE "rank" <= 10
