-- Envelopes and distinct messages per publish date and decode outcome.
WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(data, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
                 THEN from_base64(data) END AS bytes
  FROM bus_messages
), t AS (
  SELECT *, try(decode(bytes)) AS text FROM b
), r AS (
  SELECT CAST(timezone('UTC', publish_time) AS DATE) AS publish_date, message_id,
    CASE WHEN data IS NULL OR data = '' THEN 'no_data'
         WHEN bytes IS NULL THEN 'bad_base64'
         WHEN text IS NULL THEN 'bad_utf8'
         WHEN NOT coalesce(CASE WHEN json_valid(text) THEN json_type(try_cast(text AS JSON)) = 'OBJECT' END, false) THEN 'bad_json'
         ELSE 'ok'
    END AS reason
  FROM t
)
SELECT publish_date, reason, count(*) AS envelopes, count(DISTINCT message_id) AS messages FROM r GROUP BY ALL
