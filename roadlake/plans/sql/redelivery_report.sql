-- Envelopes, distinct messages, repeats and most copies of one message per publish date.
WITH m AS (
  SELECT CAST(timezone('UTC', publish_time) AS DATE) AS publish_date, message_id, count(*) AS copies
  FROM bus_messages GROUP BY ALL
)
SELECT publish_date, sum(copies) AS envelopes, count(*) AS messages, sum(copies) - count(*) AS repeated,
       max(copies) AS max_copies
FROM m GROUP BY publish_date
