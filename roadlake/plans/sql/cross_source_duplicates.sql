-- Pairs of distinct rows from different sources on one street within 60 s and 0.2 km.
WITH d AS (
  SELECT DISTINCT * FROM accident_history WHERE Street IS NOT NULL AND County IS NOT NULL AND State IS NOT NULL
), r AS (SELECT row_number() OVER () AS rid, * FROM d),
p AS (
  SELECT a.rid AS ra, b.rid AS rb, CAST(timezone('UTC', least(a.Start_Time, b.Start_Time)) AS DATE) AS "Date", a.State
  FROM r a JOIN r b
    ON a.Street = b.Street AND a.County = b.County AND a.State = b.State AND a.Source < b.Source
   AND abs(epoch_us(a.Start_Time) - epoch_us(b.Start_Time)) <= 60000000
   AND 2 * 6371.0 * asin(least(1, sqrt(
         pow(sin(radians(CAST(b.Start_Lat AS DOUBLE) - CAST(a.Start_Lat AS DOUBLE)) / 2), 2)
         + cos(radians(CAST(a.Start_Lat AS DOUBLE))) * cos(radians(CAST(b.Start_Lat AS DOUBLE)))
           * pow(sin(radians(CAST(b.Start_Lng AS DOUBLE) - CAST(a.Start_Lng AS DOUBLE)) / 2), 2)))) <= 0.2
)
SELECT "Date", State, count(*) AS pairs,
       (SELECT count(DISTINCT x) FROM (SELECT unnest([p2.ra, p2.rb]) AS x FROM p p2
         WHERE p2."Date" = p."Date" AND p2.State = p.State)) AS rows_in_pairs
FROM p GROUP BY "Date", State
