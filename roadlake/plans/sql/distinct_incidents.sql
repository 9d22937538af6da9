-- Rows, distinct ids and distinct whole rows per day and state.
WITH r AS (SELECT *, CAST(timezone('UTC', Start_Time) AS DATE) AS "Date" FROM accident_history)
SELECT "Date", State, count(*) AS "rows", count(DISTINCT ID) AS distinct_ids,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2."Date" = r."Date" AND r2.State IS NOT DISTINCT FROM r.State)) AS distinct_records
FROM r GROUP BY ALL
