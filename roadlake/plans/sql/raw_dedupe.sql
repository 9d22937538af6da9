-- One raw row per message id, the earliest landing.
WITH landed AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ingest_time) AS landing FROM raw_landing
)
SELECT * EXCLUDE (landing) REPLACE (timezone('UTC', ingest_time) AS ingest_time) FROM landed WHERE landing = 1
