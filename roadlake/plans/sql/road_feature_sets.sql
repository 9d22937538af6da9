-- Sets of flags as sums of powers of two; each is compared with every row.
WITH rows AS (
  SELECT Severity,
    CASE WHEN Amenity THEN 1 ELSE 0 END +
    CASE WHEN Bump THEN 2 ELSE 0 END +
    CASE WHEN Crossing THEN 4 ELSE 0 END +
    CASE WHEN Give_Way THEN 8 ELSE 0 END +
    CASE WHEN Junction THEN 16 ELSE 0 END +
    CASE WHEN No_Exit THEN 32 ELSE 0 END +
    CASE WHEN Railway THEN 64 ELSE 0 END +
    CASE WHEN Roundabout THEN 128 ELSE 0 END +
    CASE WHEN Station THEN 256 ELSE 0 END +
    CASE WHEN Stop THEN 512 ELSE 0 END +
    CASE WHEN Traffic_Calming THEN 1024 ELSE 0 END +
    CASE WHEN Traffic_Signal THEN 2048 ELSE 0 END +
    CASE WHEN Turning_Loop THEN 4096 ELSE 0 END AS mask
  FROM accident_history
), names AS (
  SELECT unnest(['Amenity', 'Bump', 'Crossing', 'Give_Way', 'Junction', 'No_Exit', 'Railway', 'Roundabout', 'Station', 'Stop', 'Traffic_Calming', 'Traffic_Signal', 'Turning_Loop']) AS name, unnest(range(13)) AS place
), counted AS (
  SELECT s.mask AS mask, count(*) AS incidents, count(*) FILTER (Severity IN (3, 4)) AS severe
  FROM range(1, 8192) s(mask) JOIN rows r ON r.mask & s.mask = s.mask
  GROUP BY s.mask
), singles AS (
  SELECT name, place, incidents / (SELECT count(*) FROM rows) AS share
  FROM names JOIN counted ON mask = 1 << place
)
SELECT string_agg(name, '+' ORDER BY place) AS features, any_value(incidents) AS incidents, any_value(severe) AS severe,
  any_value(incidents) / ((SELECT count(*) FROM rows) * product(share)) AS lift
FROM counted JOIN singles ON (mask >> place) & 1 = 1
GROUP BY mask
