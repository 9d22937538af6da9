-- The twenty most frequent description words per state.
WITH n AS (SELECT *, row_number() OVER () AS rid FROM accident_history),
w AS (
  SELECT State, rid, lower(unnest(regexp_split_to_array(Description, '[^\p{L}\p{Nd}]+'))) AS word
  FROM n WHERE Description IS NOT NULL
), c AS (
  SELECT State, word, count(*) AS occurrences, count(DISTINCT rid) AS "rows"
  FROM w WHERE length(word) > 1 GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY State ORDER BY occurrences DESC, word COLLATE "binary") AS INTEGER) AS "rank" FROM c
)
SELECT State, word, occurrences, "rows", "rank" FROM r WHERE "rank" <= 20
